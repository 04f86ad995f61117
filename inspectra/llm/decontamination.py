"""Find benchmark passages in training documents by winnowed fingerprints.

Every window of 13 words is named by the smallest hash among its five-word
runs.  A passage shared by a document and a benchmark item has the same
windows in both, hence the same fingerprints, so none of at least 13 words is missed.  Matching
fingerprints are then extended to whole windows and confirmed by a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import words
from inspectra.llm.shared import bitmap, documents, found, rejoin, stored

#: Bits of the bitmap of benchmark fingerprints, which every task holds.
BITS = 1 << 24


def fingerprints(split: words.Words, window: int, run: int) -> np.ndarray:
    """Smallest hash of ``run`` words in each window of ``window`` words, in the order of ``Words.grams``."""
    grams, first = split.grams(run)
    counts = np.maximum(np.diff(first) - (window - run), 0)
    ends = np.concatenate(([0], np.cumsum(counts)))
    starts = np.repeat(first[:-1] - ends[:-1], counts) + np.arange(ends[-1])
    least, width, have = grams, window - run + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        have += step
    return least[starts] if len(starts) else np.zeros(0, np.uint64)


def _item_windows(window: int, run: int):
    def emit(batches):
        for batch in batches:
            for low, high, split in words.split_column(batch.column(1), words.non_alphanumeric()):
                grams, first = split.grams(window, short=True)
                lengths = np.minimum(np.diff(split.first), window)
                length = np.repeat(lengths, np.diff(first))
                prints = grams.copy()
                prints[length == window] = fingerprints(split, window, run)
                item = np.repeat(np.arange(high - low), np.diff(first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).take(pa.array(item)), pa.array(grams.view(np.int64)),
                     pa.array(prints.view(np.int64)), pa.array(length.astype(np.int32))],
                    names=["item", "window", "print", "length"])

    return emit


def _document_hits(window: int, run: int, table: np.ndarray, short: list[int]):
    hit = pa.struct([("window", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])

    def emit(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for low, high, split in words.split_column(batch.column(1), words.non_alphanumeric()):
                found_in, found_at, found_window, found_length = [], [], [], []
                for length in [window, *short]:
                    grams, first = split.grams(length)
                    keep = np.flatnonzero(found(table, fingerprints(split, window, run) if length == window else grams))
                    owner = np.searchsorted(first, keep, side="right") - 1
                    found_in.append(owner)
                    found_at.append(keep - first[owner])
                    found_window.append(grams[keep])
                    found_length.append(np.full(len(keep), length))
                owner, at, name, length = (np.concatenate(x) for x in (found_in, found_at, found_window, found_length))
                order = np.argsort(owner, kind="stable")
                hits = pa.StructArray.from_arrays(
                    [pa.array(name[order].view(np.int64)), pa.array(at[order].astype(np.int32)), pa.array((at + length)[order].astype(np.int32))],
                    fields=list(hit))
                offsets = np.searchsorted(owner[order], np.arange(high - low + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + high - low)), batch.column(0).slice(low, high - low),
                     pa.array(np.diff(split.first).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), hits)],
                    names=["row", "id", "n_words", "hits"])
                row += high - low

    return emit


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13, run: int = 5) -> DataFrame:
    """Mark the words of each document that lie in a window of ``window`` words shared with a benchmark item.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words in a
    shared window), ``spans`` (word ranges [start, end) that are shared, in order)
    and ``items`` (ids, as sorted strings, of the items with a shared window).

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case.  An item of fewer than ``window`` words is one window; NULL, empty and wordless
    texts have none.  Items with a NULL id mark words but are not named.  Repeated rows are
    judged one by one.  Other columns are ignored.
    """
    source = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    windows = stored(source.mapInArrow(_item_windows(window, run), "item string, window long, print long, length int"), "item-windows")
    short = [r["length"] for r in windows.where(F.col("length") < window).select("length").distinct().collect()]
    table = bitmap(windows, "print", BITS)
    by_window = windows.groupBy("window").agg(F.collect_set("item").alias("items"))

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    judged = stored(
        texts.mapInArrow(_document_hits(window, run, table, short),
                         f"row long, id {kind}, n_words long, hits array<struct<window:long,start:int,end:int>>"),
        "document-windows")
    hits = rejoin(judged.select("row", F.explode("hits").alias("hit")).select("row", "hit.*"), by_window, ["window"])
    zero = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def merge(spans, span):
        last = F.element_at(spans, -1)
        grown = F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
        return F.when((F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end"] >= span["start"]), grown).otherwise(F.concat(spans, F.array(span)))

    per_row = hits.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("found"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    per_row = per_row.select("row", F.aggregate("found", zero, merge).alias("spans"), "items")
    return judged.drop("hits").join(per_row, "row", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]), F.lit(0)).alias("n_hit"),
        F.coalesce("spans", zero).alias("spans"), F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"))


def is_contaminated(percent: int = 5):
    """True where shared words make up at least ``percent`` of a document."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """How much of every stored document is benchmark text, and of which items."""
    items = spark.read.parquet(f"{base.rstrip('/')}/benchmark.parquet")
    out = find_contamination(documents(spark, base), items)
    return out.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
