"""Fetching pending windows from the API and landing them.

The pending windows (a small table, one row per 90-day window) name what to
request; the REST source fetches exactly those windows in parallel (the
name filter is pushed into the source).  A window succeeds when none of its
requests failed: its records are written as one raw CSV (none for an empty
window) and it is recorded in the ledger; a failed window writes nothing,
is not recorded, and stays pending for the next run while the others land.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.schema import FEED_COLUMNS
from inspectra.sources import rest
from inspectra.sources.csv_files import write_window_csv


def fetch_pending(
    spark: SparkSession,
    pending: DataFrame,
    source_options: dict[str, str],
    raw_root: str,
    ledger_path: str,
    completed_at: str,
) -> DataFrame:
    """Fetch and land the ``pending`` windows; return ``(name, status, error, records)`` per window."""
    names = sorted(r["name"] for r in pending.select("name").collect())
    if not names:
        return spark.createDataFrame([], "name string, status string, error string, records long")
    rest.register(spark)
    fetched = (
        spark.read.format(rest.SOURCE_NAME)
        .options(**source_options)
        .option("windows", ",".join(names))
        .load()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        failed = fetched.filter(F.col("error").isNotNull()).groupBy("window_name").agg(F.first("error").alias("error"))
        records = fetched.filter(F.col("error").isNull()).join(failed.select("window_name"), "window_name", "left_anti")
        rows = records.select(
            *FEED_COLUMNS,
            F.col("window_name").alias("_file"),
            (F.col("page_offset") * F.lit(1 << 32) + F.col("position").cast("long")).alias("_seq"),
        )
        write_window_csv(rows, raw_root)
        counts = records.groupBy("window_name").agg(F.count(F.lit(1)).alias("records"))
        listed = spark.createDataFrame([(n,) for n in names], "window_name string")
        report = (
            listed.join(failed, "window_name", "left")
            .join(counts, "window_name", "left")
            .select(
                F.col("window_name").alias("name"),
                F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
                "error",
                F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        done = report.filter(F.col("status") == "ok").select(
            "name", F.lit(completed_at).cast("timestamp").alias("completed_at")
        )
        done.write.mode("append").parquet(ledger_path)
        report.count()
    finally:
        fetched.unpersist()
    return report
