"""Copying the store to a replica, and exporting it to a relational database.

``snapshot_sync`` clears the replica's ready flag, overwrites each of the
four tables with a full copy (every row and column, schema unchanged), and
raises the flag only after the last copy has finished, so a reader that
checks the flag never sees a half-copied replica.

``jdbc_append_absent`` appends the rows whose keys the target database does
not hold yet: the target's keys are read through JDBC in parallel
partitions, new rows are found with an anti join, and the rest is a
batched JDBC append.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.schema import STORE_KEYS, STORE_TABLES

STATUS = "etl_status"
STATUS_SCHEMA = T.StructType([T.StructField("ready", T.BooleanType(), False)])


def set_ready(spark: SparkSession, root: str, ready: bool) -> None:
    spark.createDataFrame([(ready,)], STATUS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/{STATUS}")


def is_ready(spark: SparkSession, root: str) -> bool:
    try:
        rows = spark.read.parquet(f"{root}/{STATUS}").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
    return bool(rows) and bool(rows[0]["ready"])


def snapshot_sync(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace the replica under ``root`` with full copies, then mark it ready.

    Returns ``(table_name, row_count)`` counted on the replica copies.
    """
    set_ready(spark, root, False)
    for name in STORE_TABLES:
        tables[name].write.mode("overwrite").parquet(f"{root}/{name}")
    set_ready(spark, root, True)
    parts = [
        spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in STORE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jdbc_append_absent(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: dict[str, str] | None = None,
    batch_size: int = 10000,
    read_partitions: int = 16,
) -> int:
    """Append rows of ``df`` whose key is absent from the JDBC ``table``; returns rows appended."""
    spark = df.sparkSession
    props = dict(properties or {})
    key_list = ", ".join(keys)
    held = spark.read.jdbc(url, f"(SELECT {key_list} FROM {table}) held_keys", properties=props)
    held = held.repartition(read_partitions, *keys)
    new = df.join(held, list(keys), "left_anti")
    n = new.count()
    if n:
        new.write.option("batchsize", str(batch_size)).mode("append").jdbc(url, table, properties=props)
    return n


def export_store(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None) -> dict[str, int]:
    """Append each store table's absent keys to the database, dimensions before facts."""
    return {t: jdbc_append_absent(tables[t], url, t, list(STORE_KEYS_EXPORT[t]), properties) for t in STORE_TABLES}


# Keys the exported tables are unique on (visits and citations by id).
STORE_KEYS_EXPORT = {**STORE_KEYS, "inspections": ("id",), "inspection_violations": ("id",)}
