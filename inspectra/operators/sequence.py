"""Consecutive rows per key without putting a whole key in one task.

``lag`` over ``Window.partitionBy(key)`` sorts every key inside one task,
so an establishment holding a third of all visits would be ranked by a
single core.  Here the rows are range-partitioned on the full ordering
``(key, order...)`` instead: the partitioner samples that ordering, so a
hot key is cut into several contiguous ranges of similar size.  Each task
sorts its range and pairs neighbours in an Arrow-batched pass; the only
pairs it cannot see are those straddling two ranges, and those come from a
second, tiny step over each range's first and last row (two rows per
partition, whatever the data size).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.session import checkpoint_root

PAIR, HEAD, TAIL = 0, 1, 2


def _pair_schema(key: str, key_type, fields: Sequence[T.StructField]) -> T.StructType:
    cols = [T.StructField("_kind", T.IntegerType()), T.StructField("_part", T.IntegerType())]
    cols.append(T.StructField(key, key_type))
    cols += [T.StructField(f"prev_{f.name}", f.dataType) for f in fields]
    cols += [T.StructField(f"next_{f.name}", f.dataType) for f in fields]
    return T.StructType(cols)


def consecutive_pairs(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    values: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Every pair of consecutive rows within ``key`` under ``order``.

    ``order`` must be a total order within a key (end it with a unique id),
    given as sort expressions.  Returns ``key, prev_<v>..., next_<v>...``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort_cols = [F.col(key).asc()] + list(order)
    fields = [df.schema[v] for v in values]
    key_type = df.schema[key].dataType
    schema = _pair_schema(key, key_type, fields)
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).select(key, *values)
    value_names = list(values)

    def pair_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        carry = None
        first = None
        for b in batches:
            if b.empty:
                continue
            if first is None:
                first = b.iloc[:1]
            cur = pd.concat([carry, b], ignore_index=True) if carry is not None else b.reset_index(drop=True)
            k = cur[key].to_numpy()
            same = k[1:] == k[:-1]
            if same.any():
                before = cur.iloc[:-1][same]
                after = cur.iloc[1:][same]
                out = {"_kind": PAIR, "_part": part, key: after[key].to_numpy()}
                for v in value_names:
                    out[f"prev_{v}"] = before[v].to_numpy()
                    out[f"next_{v}"] = after[v].to_numpy()
                yield pd.DataFrame(out)[schema.fieldNames()]
            carry = cur.iloc[-1:]
        if first is not None:
            for kind, row in ((HEAD, first), (TAIL, carry)):
                out = {"_kind": [kind], "_part": [part], key: row[key].to_numpy()}
                for v in value_names:
                    out[f"prev_{v}"] = row[v].to_numpy()
                    out[f"next_{v}"] = row[v].to_numpy()
                yield pd.DataFrame(out)[schema.fieldNames()]

    # One Python pass yields both the in-range pairs and the boundary rows;
    # a reliable checkpoint lets both branches read it without a second pass.
    marked = ranged.mapInPandas(pair_up, schema).checkpoint(eager=True)
    inner = marked.filter(F.col("_kind") == PAIR)
    edges = marked.filter(F.col("_kind") != PAIR)
    # Boundary rows: at most two per partition.  Ordered by partition then
    # head before tail, the row before each head is the tail of the previous
    # non-empty range, its true predecessor.
    w = Window.orderBy("_part", "_kind")
    prev_key = F.lag(key).over(w)
    prev_vals = [F.lag(f"next_{v}").over(w).alias(f"_p_{v}") for v in value_names]
    lagged = edges.select("_kind", key, prev_key.alias("_prev_key"), *prev_vals, *[f"next_{v}" for v in value_names])
    cross = lagged.filter((F.col("_kind") == HEAD) & (F.col("_prev_key") == F.col(key))).select(
        key, *[F.col(f"_p_{v}").alias(f"prev_{v}") for v in value_names], *[f"next_{v}" for v in value_names]
    )
    cols = [key, *[f"prev_{v}" for v in value_names], *[f"next_{v}" for v in value_names]]
    return inner.select(*cols).unionByName(cross.select(*cols))
