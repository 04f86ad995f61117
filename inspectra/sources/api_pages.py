"""Fetched API pages to raw window records.

A page body is a JSON array of records keyed by feed column names.  The
array is parsed with a fixed schema (every feed column as text), so extra
keys are ignored, missing keys become NULL and key order never matters;
``posexplode`` keeps each record's position in its page.  Everything stays
in the JVM: one narrow projection, no Python per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.schema import FEED_COLUMNS, RAW_RECORD_SCHEMA

OK_STATUS = 200
RECORDS_SCHEMA = T.ArrayType(RAW_RECORD_SCHEMA)


def json_records(pages: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One row per record of every page body: ``keep`` columns, position, the 27 feed columns.

    Bodies that are not JSON arrays (error objects, junk) give no rows;
    the array check matters because ``from_json`` with an array schema would
    wrap a lone object into a one-element array.
    """
    parsed = pages.filter(F.json_array_length("body").isNotNull()).select(
        *keep, F.from_json("body", RECORDS_SCHEMA, {"mode": "PERMISSIVE"}).alias("_records")
    )
    exploded = parsed.select(*keep, F.posexplode("_records").alias("position", "_r"))
    return exploded.select(
        *keep[:1], F.col("position").cast("int").alias("position"), *keep[1:], *[F.col(f"_r.{c}").alias(c) for c in FEED_COLUMNS]
    )


def json_records_scan(pages: DataFrame) -> DataFrame:
    """Records of every successful page, whatever happened to other pages of its window."""
    return json_records(pages.filter(F.col("http_status") == OK_STATUS))


def successful_windows(pages: DataFrame) -> DataFrame:
    """Windows whose every page succeeded (one row per window name)."""
    return (
        pages.groupBy("window_name")
        .agg(F.bool_and(F.col("http_status") == OK_STATUS).alias("_ok"))
        .filter("_ok")
        .select("window_name")
    )


def fetch_window_pages(pages: DataFrame) -> DataFrame:
    """Records of windows whose every page succeeded; a failed window gives none and stays pending.

    Repeated requests of the same window and offset are all kept.  The set
    of windows is tiny next to the pages, and the semi join lets adaptive
    execution broadcast it after measuring its size.
    """
    ok = pages.join(successful_windows(pages), "window_name", "left_semi")
    return json_records(ok, keep=("request_id", "window_name"))


def land_windows(pages: DataFrame, raw_root: str, ledger_path: str, completed_at: str) -> DataFrame:
    """Land fetched pages: one raw CSV per successful window, and a ledger entry per success.

    A window's rows keep fetch order as ``_seq``: requests are numbered in
    the order they were sent, and a record's position in its page is below
    2**32, so ``request_id * 2**32 + position`` orders rows exactly without
    ranking a window inside one task.  Windows whose pages all came back empty write no file
    but are still recorded as finished; failed windows write nothing and are
    not recorded, so they stay pending.  Returns the landed records.
    """
    from inspectra.sources.csv_files import write_window_csv

    records = fetch_window_pages(pages)
    rows = records.withColumn(
        "_seq", F.col("request_id").cast("long") * F.lit(1 << 32) + F.col("position").cast("long")
    )
    write_window_csv(rows.withColumnRenamed("window_name", "_file"), raw_root)
    done = successful_windows(pages).select(
        F.col("window_name").alias("name"), F.lit(completed_at).cast("timestamp").alias("completed_at")
    )
    spark = pages.sparkSession
    try:
        held = spark.read.parquet(ledger_path).select("name")
        done = done.join(held, "name", "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    # Only windows not yet recorded are appended, so a rerun keeps names unique.
    done.write.mode("append").parquet(ledger_path)
    return records
