"""Window CSV files: the raw and clean batches exchanged between pipeline stages.

A window is stored as one CSV dataset with a header, under a folder named
by the window (``<root>/_file=<window name>/part-*.csv.gz``).  Rows are range
partitioned on ``(_file, _seq)`` and sorted, so a window's parts hold
consecutive ``_seq`` ranges in part order: read in order they are the
window file in fetch order, and a huge window is written by several tasks
instead of one.  Parts are compressed (``.csv.gz``), which Spark and most CSV
readers take as they are.  Writing uses dynamic partition overwrite, so rewriting a
window replaces it and leaves the others alone.

Values are fully quoted with doubled-quote escapes and no white-space
trimming, so commas, quotes, newlines, tabs and padding survive; the reader
parses multi-line records and checks each file's header against the
expected layout instead of binding columns by position.
"""

from __future__ import annotations

import csv
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.schema import FEED_COLUMNS, FILE_COL, SEQ_COL

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "compression": "gzip",
}

# Rows of one part file at most, about; a task sorts so many rows in 250 MB.
PART_ROWS = 250_000

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def parts_for(rows: DataFrame) -> int:
    """Tasks that write ``rows`` (stored ones, as they are counted): more for more rows, so that a task's memory does not grow."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // PART_ROWS))


def write_window_csv(
    df: DataFrame,
    root: str,
    columns: Sequence[str] = FEED_COLUMNS,
    file_col: str = FILE_COL,
    seq_col: str = SEQ_COL,
    partitions: int | None = None,
) -> None:
    """Write each window (``file_col``) as a header CSV in ``seq_col`` order, replacing earlier ones."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = df.select(*columns, seq_col, file_col)
    ordered = out.repartitionByRange(n, file_col, seq_col).sortWithinPartitions(file_col, seq_col)
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**WRITE_OPTIONS).partitionBy(file_col).csv(root)


def window_csv_schema(columns: Sequence[str] = FEED_COLUMNS, seq_col: str = SEQ_COL, file_col: str = FILE_COL):
    return T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns]
        + [T.StructField(seq_col, T.LongType(), True), T.StructField(file_col, T.StringType(), True)]
    )


def read_window_csv(
    spark: SparkSession,
    root: str,
    columns: Sequence[str] = FEED_COLUMNS,
    seq_col: str = SEQ_COL,
    file_col: str = FILE_COL,
) -> DataFrame:
    """Read window CSVs back by header name; an empty field reads as NULL."""
    schema = window_csv_schema(columns, seq_col, file_col)
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(root)
    return df.select(
        file_col, seq_col, *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns]
    )


def window_files(spark: SparkSession, root: str, names: Collection[str] | None = None) -> dict[str, str]:
    """Every file under ``root``, or only those of the windows in ``names``, with its window; a listing, which reads no data."""
    paths = [unquote(p) for p in spark.read.text(root).inputFiles()]
    windows = {p: p.split(f"/{FILE_COL}=")[1].split("/")[0] if f"/{FILE_COL}=" in p else p.rsplit("/", 1)[1] for p in paths}
    return {p: unquote(w) for p, w in windows.items() if names is None or unquote(w) in names}


def file_headers(spark: SparkSession, root: str, names: Collection[str] | None = None) -> DataFrame:
    """Each CSV file under ``root`` (of the windows in ``names``) with its window and first line, which no line break inside a name cuts."""
    paths = list(window_files(spark, root, names))
    if not paths:
        return spark.createDataFrame([], f"path string, {FILE_COL} string, header string")
    lines = spark.read.option("basePath", root).text(paths)
    window = F.col(FILE_COL).cast("string") if FILE_COL in lines.columns else F.col("_metadata.file_name")
    lines = lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), "value", window.alias(FILE_COL),
    )
    return lines.where("_block = 0").groupBy("path", FILE_COL).agg(F.min_by("value", "_row").alias("header"))


def read_csv_by_header(
    spark: SparkSession,
    root: str,
    columns: Sequence[str] = FEED_COLUMNS,
    malformed_col: str | None = None,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Read raw CSVs whose headers may differ in column set and order, binding columns by name.

    Files are grouped by distinct header (a handful of layouts, however many
    files); each group is read by position under its own header, and the groups
    are unioned by name.  Columns a file lacks are NULL; an empty field is
    NULL.  Every value stays text.  A column without a name keeps its place but
    is not read; of columns with the same name the first is.  Files without a header give no rows.
    With ``names``, only files of these windows are opened.

    With ``malformed_col``, three columns follow: that one holds the text of a record with more or
    fewer fields than its header, ``_file`` the window, and ``_row`` numbers that rise along each file.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in file_headers(spark, root, names).collect():
        cells = next(csv.reader([row["header"].lstrip("\ufeff")]), [])
        if cells:
            groups.setdefault(tuple(cells), []).append(unquote(row["path"]))
    opts = {k: v for k, v in READ_OPTIONS.items() if k not in ("enforceSchema", "mode")}
    text = T.StringType()
    out = None
    for header, paths in sorted(groups.items()):
        places: dict[str, int] = {}
        for i, name in enumerate(header):
            if name and name.lower() not in map(str.lower, places):
                places[name] = i
        in_windows = all(f"/{FILE_COL}=" in p for p in paths)
        schema = T.StructType([T.StructField(f"c{i}", text) for i in range(len(header))])
        if malformed_col:
            schema.add(malformed_col, text)
        if in_windows:
            schema.add(FILE_COL, text)
        reader = spark.read.options(**opts).option("enforceSchema", "true").option("basePath", root)
        part = reader.option("columnNameOfCorruptRecord", malformed_col or "_malformed").schema(schema).csv(paths)
        picked = [F.when(F.col(f"c{i}") != "", F.col(f"c{i}")).alias(name) for name, i in places.items()]
        if malformed_col:
            window = F.col(FILE_COL) if in_windows else F.col("_metadata.file_name")
            picked += [F.col(malformed_col), window.alias(FILE_COL), F.monotonically_increasing_id().alias("_row")]
        part = part.select(*picked)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        extra = [T.StructField(malformed_col, text), T.StructField(FILE_COL, text), T.StructField("_row", T.LongType())] if malformed_col else []
        return spark.createDataFrame([], T.StructType([T.StructField(c, text) for c in columns] + extra))
    return out


def window_names(spark: SparkSession, root: str, names: Collection[str] | None = None) -> DataFrame:
    """The window (``_file``) of every file under ``root`` (and in ``names``), files without any content included."""
    return spark.createDataFrame([(n,) for n in sorted(set(window_files(spark, root, names).values()))], f"{FILE_COL} string")
