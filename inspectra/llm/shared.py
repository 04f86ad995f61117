"""Helpers that several text operators use: stored intermediate tables and bounded membership bitmaps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.session import stored as stored

#: Bits of one bitmap row, as Spark's bitmap functions lay them out.
ROW_BITS = 32768


def bitmap(keys: DataFrame, key: str, bits: int) -> np.ndarray:
    """Bit set over ``bits`` positions with the low bits of every 64-bit key set.

    The size is fixed by ``bits`` (a power of two), whatever the number of
    keys; a fuller bitmap lets more strangers pass but never loses a key.
    """
    position = F.col(key).bitwiseAND(F.lit(bits - 1))
    rows = (
        keys.where(F.col(key).isNotNull())
        .groupBy(F.shiftright(position, 15).alias("row"))
        .agg(F.bitmap_construct_agg(position.bitwiseAND(F.lit(ROW_BITS - 1))).alias("bits"))
        .toArrow()
    )
    out = np.zeros((max(bits // ROW_BITS, 1), ROW_BITS // 8), np.uint8)
    for row, value in zip(rows["row"].to_pylist(), rows["bits"].to_pylist(), strict=True):
        out[row] = np.frombuffer(value, np.uint8)
    return out.reshape(-1)


def found(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit keys may be in a bitmap made by :func:`bitmap`."""
    position = keys & np.uint64(len(table) * 8 - 1)
    return (table[(position >> np.uint64(3)).astype(np.int64)] >> (position & np.uint64(7)).astype(np.uint8)) & 1 == 1


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The stored documents under a data folder."""
    return spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")


def quoted(column: str) -> str:
    """A column's name as Spark reads it literally, whatever characters it holds."""
    return "`" + column.replace("`", "``") + "`"


def sha256(value: Column) -> Column:
    """Lowercase hex SHA-256 of a text in UTF-8."""
    return F.sha2(value.cast("binary"), 256)


def rejoin(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join one row per key back to many rows per key, so that a hot key can be split.

    An aggregate is already partitioned by its keys and would reach the join
    without a shuffle of its own, which keeps Spark from splitting skewed
    partitions.  A second key, derived from the first, makes both sides shuffle.
    """
    part = F.xxhash64(*keys)
    return rows.withColumn("_part", part).join(groups.withColumn("_part", part), [*keys, "_part"], how).drop("_part")


def with_derived(df: DataFrame, name: str, value: Column, run, kind: str) -> DataFrame:
    """Append the column that an Arrow function derives from ``value``; it replaces a column of that name."""
    kept = [c for c in df.columns if c.lower() != name.lower()]
    packed = df.select(F.struct(*(F.col(quoted(c)) for c in kept)).alias("row"), value.alias("value"))
    made = packed.mapInArrow(run, T.StructType([packed.schema["row"], *T.StructType.fromDDL(kind)]))
    return made.select("row.*", F.col(made.columns[-1]).alias(name))
