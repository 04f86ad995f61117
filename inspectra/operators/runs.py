"""Batch runs over raw window files: per-file outcomes, cleaning, and the audit of removed rows.

Raw files are parsed once, each by its own header, into a stored table that both
the report and the cleaning read.  Files that cannot be parsed are reported with their error and
withheld from the clean output; the others are cleaned together.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions.text import feed_day, row_digest
from inspectra.operators import cleaning
from inspectra.schema import FEED_COLUMNS, FILE_COL, SEQ_COL
from inspectra.session import checkpoint_root, stored
from inspectra.sources.csv_files import file_headers, parts_for, read_csv_by_header, window_names, write_window_csv

MALFORMED = "_malformed"
LOG = logging.getLogger(__name__)


def parse_raw_files(spark: SparkSession, root: str, names: Collection[str] | None = None) -> DataFrame:
    """Raw rows (of the windows in ``names``) in the feed's layout, with their window, place and, if malformed, their text; parsed once."""
    rows = read_csv_by_header(spark, root, malformed_col=MALFORMED, names=names)
    place = F.coalesce(F.col(SEQ_COL).try_cast("long"), F.col("_row")) if SEQ_COL in rows.columns else F.col("_row")
    return stored(cleaning.enforce_column_layout(rows.withColumn(SEQ_COL, place), keep=(FILE_COL, SEQ_COL, MALFORMED)), "parsed")


def raw_file_report(
    spark: SparkSession, root: str, parsed: DataFrame | None = None, names: Collection[str] | None = None
) -> DataFrame:
    """Per raw window file: status ``ok`` or ``failed``, the error, and its data rows.

    Columns may come in any order, be missing or be unknown.  A file fails when it has
    no header, or when any of its records has more or fewer fields than its header.
    A window stored as several part files fails if any part does.  ``parsed`` saves parsing again; ``names`` limits the
    report to these windows, and no other file is opened.
    """
    checkpoint_root(spark)
    parsed = parse_raw_files(spark, root, names) if parsed is None else parsed
    found = parsed.groupBy(FILE_COL).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(MALFORMED).isNotNull()).alias("_bad"))
    headed = file_headers(spark, root, names).where("header != ''").select(FILE_COL).distinct().withColumn("_headed", F.lit(True))
    error = F.when(F.col("_headed").isNull(), F.lit("no header")).when(
        F.col("_bad") > 0, F.concat(F.col("_bad").cast("string"), F.lit(" records do not match the header")))
    report = window_names(spark, root, names).join(found, FILE_COL, "left").join(headed, FILE_COL, "left")
    return report.select(
        F.col(FILE_COL).alias("file"),
        F.when(error.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        error.alias("error"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
    ).checkpoint()


def pending_report(report: DataFrame, pending: DataFrame) -> DataFrame:
    """The outcome of every pending file (a ``name`` column); one that the run could not read has failed."""
    return pending.select(F.col("name").alias("file")).distinct().join(report, "file", "left").select(
        "file",
        F.coalesce("status", F.lit("failed")).alias("status"),
        F.when(F.col("status").isNull(), F.lit("no readable file")).otherwise(F.col("error")).alias("error"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
    )


def report_with_totals(report: DataFrame) -> DataFrame:
    """The per-file report, then one row of totals: files, succeeded, failed, and the rows of good files."""
    totals = report.agg(
        F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("rows"))), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "ok").alias("succeeded"),
        F.count_if(F.col("status") != "ok").alias("failed"),
    ).withColumn("kind", F.lit("total"))
    return report.withColumn("kind", F.lit("file")).unionByName(totals, allowMissingColumns=True).select(
        "kind", "file", "status", "error", "rows", "files", "succeeded", "failed")


def clean_raw_files(
    spark: SparkSession,
    raw_root: str,
    clean_root: str,
    pending: DataFrame | None = None,
) -> DataFrame:
    """Clean the raw window files that can be parsed (and are pending) into clean windows.

    ``pending`` (a ``name`` column) limits the run to files not yet cleaned; the others are not opened.
    Duplicates are dropped within each file only.  Returns the file report.
    """
    names = None if pending is None else {r["name"] for r in pending.select("name").distinct().collect()}
    parsed = parse_raw_files(spark, raw_root, names)
    report = raw_file_report(spark, raw_root, parsed, names)
    good = report.filter(F.col("status") == "ok").select(F.col("file").alias(FILE_COL))
    raw = parsed.drop(MALFORMED).join(good, FILE_COL, "left_semi")
    parts = parts_for(parsed)
    clean = stored(cleaning.clean_pipeline(raw), "cleaned", parts)
    write_window_csv(clean.withColumns({c: F.col(c).cast("string") for c in FEED_COLUMNS}), clean_root, partitions=parts)
    return report


def cleaning_audit(feed: DataFrame, cursor: dt.date) -> DataFrame:
    """Rows removed by the missing-key rule, the within-file duplicate rule and the cursor filter.

    One row per rule with the rows it saw and the rows it removed, in
    pipeline order (the cursor filter applies to the cleaned rows).  All
    three come from one aggregate over the within-file duplicate groups:
    a group's size counts its rows, a NULL key removes the whole group, and
    each surviving group is one deduplicated row.  Groups are told apart by a digest
    of their rows, so that no text is shuffled.
    """
    checked = cleaning.before_key_check(feed)
    data = [c for c in checked.columns if c not in (FILE_COL, SEQ_COL)]
    missing = F.col("camis").isNull() | F.col("dba").isNull()
    stale = ~F.coalesce(feed_day("record_date") > F.lit(cursor), F.lit(False))
    rows = checked.select(FILE_COL, row_digest(data).alias("_row"), missing.alias("_missing"), stale.alias("_stale"))
    groups = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_c"))
    missing, stale = F.col("_missing"), F.col("_stale")
    j = groups.agg(
        F.sum("_c").alias("n0"),
        F.coalesce(F.sum(F.when(missing, F.col("_c"))), F.lit(0)).alias("r1"),
        F.count_if(~missing).alias("n2"),
        F.count_if(~missing & stale).alias("r3"),
    )
    return j.select(
        F.inline(
            F.array(
                F.struct(F.lit("drop_nulls").alias("rule"), F.col("n0").alias("rows_in"), F.col("r1").alias("rows_removed")),
                F.struct(
                    F.lit("remove_duplicates").alias("rule"),
                    (F.col("n0") - F.col("r1")).alias("rows_in"),
                    (F.col("n0") - F.col("r1") - F.col("n2")).alias("rows_removed"),
                ),
                F.struct(F.lit("incremental_filter").alias("rule"), F.col("n2").alias("rows_in"), F.col("r3").alias("rows_removed")),
            )
        )
    )


def clean_every_file(feed: DataFrame, listed: DataFrame, clean_root: str) -> DataFrame:
    """Clean all raw files of ``feed`` into ``clean_root`` and report each one's rows by what became of them.

    ``listed`` (a ``name`` column) names stored raw files; one without any feed rows is empty and fails.  Each group of equal
    rows in a file is tagged once with the rule that drops it, or else keeps its first row, so that the counts
    and the clean files come from the same pass.  A failed file has no clean file.
    """
    checkpoint_root(feed.sparkSession)
    steps = cleaning.CLEANING_STEPS
    rows = cleaning.evaluate_once(cleaning.clean_pipeline(feed, steps[: steps.index(cleaning.validate_types)]))
    rule = F.when(~cleaning.type_check(rows), "type").when(F.col("camis").isNull() | F.col("dba").isNull(), "key")
    tagged = cleaning.validated_dates(rows.withColumn("_dropped", rule))
    data = [c for c in tagged.columns if c not in (FILE_COL, SEQ_COL)]
    groups = tagged.groupBy(FILE_COL, *data).agg(F.min(SEQ_COL).alias(SEQ_COL), F.count(F.lit(1)).alias("_copies"))
    groups = stored(groups, "cleaned", parts_for(feed))
    kept = groups.where("_dropped is null")
    write_window_csv(kept.withColumns({c: F.col(c).cast("string") for c in FEED_COLUMNS}), clean_root, partitions=parts_for(groups))
    total = lambda which, rows: F.coalesce(F.sum(F.when(which, rows)), F.lit(0))
    is_kept = F.col("_dropped").isNull()
    counts = groups.groupBy(F.col(FILE_COL).alias("name")).agg(
        F.sum("_copies").alias("rows_in"), total(F.col("_dropped") == "type", F.col("_copies")).alias("dropped_type"),
        total(F.col("_dropped") == "key", F.col("_copies")).alias("dropped_key"),
        total(is_kept, F.col("_copies") - 1).alias("dropped_duplicate"), F.count_if(is_kept).alias("rows_out"))
    names = listed.select("name").unionByName(counts.select("name")).distinct()
    failed = F.col("rows_in").isNull()
    report = names.join(counts, "name", "left").select(
        "name", F.when(failed, "failed").otherwise("success").alias("status"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_in", "dropped_type", "dropped_key", "dropped_duplicate", "rows_out")],
        F.when(failed, "the file has no records").alias("error")).checkpoint()
    found = {r["status"]: r["count"] for r in report.groupBy("status").count().collect()}
    LOG.info("%d files: %d cleaned, %d failed", sum(found.values()), found.get("success", 0), found.get("failed", 0))
    return report
