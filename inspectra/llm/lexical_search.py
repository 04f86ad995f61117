"""Ranked search over whole texts, with bit-sliced Bloom signatures to leave out what cannot rank.

Documents are taken a megabyte at a time.  Each such block has a signature: one row of bits over its documents
for each hash position.  A document sets the positions of each of its terms, once for the term and again for every doubling of
the number of times it holds it.  The rows of a query term, combined, show every document that has it, and perhaps a few more; the sum of the
terms' weights over those rows bounds a document's score from above.  Documents whose bound reaches
the scores found so far are scored exactly, best bounds first, so no document that ranks is lost.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inspectra.llm import words
from inspectra.llm.shared import documents, quoted, stored

#: Positions of a signature (a power of two), and how many each term sets.
POSITIONS, HASHES = 4096, 2
#: A term's occurrences are told apart as 1, 2-3, 4-7 and 8 or more.
LEVELS = 4
#: Bytes of query text searched for in one pass over the documents.
QUERY_BYTES = 1 << 20
#: Query terms looked up at once.
TERMS = 4096


@dataclass
class Queries:
    """Queries of one pass: distinct terms and their weights; query ``i`` has ``term[first[i]:first[i + 1]]``, ``times`` each."""

    size: int
    terms: np.ndarray
    term: np.ndarray
    times: np.ndarray
    first: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, texts: pa.Array) -> Queries:
        data, offsets = words.buffers(texts)
        split = words.split(data, offsets, words.non_alphanumeric())
        terms, which = np.unique(split.hashes, return_inverse=True)
        owner = np.repeat(np.arange(len(texts)), np.diff(split.first))
        pairs, times = np.unique(owner * max(len(terms), 1) + which, return_counts=True)
        owner, term = np.divmod(pairs, max(len(terms), 1))
        return cls(len(texts), terms, term, times, np.searchsorted(owner, np.arange(len(texts) + 1)))


@dataclass
class Counts:
    """What scores need to know of all documents: how many have a term at all, and all terms with repeats."""

    documents: int
    terms: int


def _block(split: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and number of times of each distinct pair in a block, in this order."""
    owner = np.repeat(np.arange(len(split.first) - 1), np.diff(split.first))
    order = np.lexsort((split.hashes, owner))
    owner, term = owner[order], split.hashes[order]
    begin = np.flatnonzero(np.concatenate((np.ones(min(len(term), 1), bool), (owner[1:] != owner[:-1]) | (term[1:] != term[:-1]))))
    return owner[begin], term[begin], np.diff(np.append(begin, len(term)))


def _count(terms: np.ndarray):
    """Documents that hold each of ``terms`` (by its place), that hold any term (-1), and all terms with repeats (-2)."""

    def run(batches):
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, _, split in words.split_column(batch.column(0), words.non_alphanumeric()):
                _, term, _ = _block(split)
                at = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
                total[:-2] += np.bincount(at[terms[at] == term], minlength=len(terms)) if len(terms) else 0
                total[-1] += np.count_nonzero(np.diff(split.first))
                total[-2] += len(split.hashes)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.where(places < len(terms), places, places - len(total))), pa.array(total[places])], names=["place", "n"])

    return run


def _share(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term's occurrences in a document count for, by the document's relative length."""
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def _rows(terms: np.ndarray, level: int) -> np.ndarray:
    """Signature positions of terms at one level of occurrences."""
    mixed = words.mix(terms + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    return np.stack([(mixed >> np.uint64(16 * i)) & np.uint64(POSITIONS - 1) for i in range(HASHES)]).astype(np.int64)


def signature(owner: np.ndarray, term: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
    """Bits of a block's ``size`` documents, packed eight to a byte, for each position."""
    bits = np.zeros((POSITIONS, size), np.uint8)
    for level in range(LEVELS):
        often = times >= 1 << level
        bits[_rows(term[often], level), owner[often]] = 1
    return np.packbits(bits, axis=1)


def _search(queries: Queries, counts: Counts, k: int):
    """The ``k`` best documents of one task for each query."""
    blocks = [[slice(low, min(low + TERMS, stop)) for low in range(start, stop, TERMS)]
              for start, stop in zip(queries.first[:-1].tolist(), queries.first[1:].tolist(), strict=True)]
    rows = [_rows(queries.terms, level) for level in range(LEVELS)]

    def best_of(names: pa.Array, split: words.Words, best: list[list]) -> None:
        """Add the documents of one block that reach the best ones found so far."""
        size, (owner, term, times) = len(names), _block(split)
        length = 75 + 25 * np.diff(split.first) * counts.documents // max(counts.terms, 1)
        slices = signature(owner, term, times, size)
        # Occurrences in a level count for at most what its largest number does; the last level has no largest number.
        tops = np.stack([*(_share(np.int64((2 << level) - 1), length) for level in range(LEVELS - 1)), np.full(size, 1_000_000)])
        steps = np.diff(tops, axis=0, prepend=0)
        place = np.minimum(np.searchsorted(queries.terms, term), len(queries.terms) - 1)
        asked = queries.terms[place] == term
        key, times = owner[asked] * len(queries.terms) + place[asked], times[asked]

        def bound(own: slice) -> np.ndarray:
            present = (np.unpackbits(np.bitwise_and.reduce(slices[r[:, queries.term[own]]]), axis=1, count=size) for r in rows)
            return sum(step * (queries.weights[own] @ bits) for step, bits in zip(steps, present, strict=True))

        def score(own: slice, some: np.ndarray) -> np.ndarray:
            wanted = some[:, None] * len(queries.terms) + queries.term[own]
            at = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
            return (queries.weights[own] * _share(np.where(key[at] == wanted, times[at], 0), length[some, None])).sum(axis=1)

        if not len(key):
            return
        for found, own in zip(best, blocks, strict=True):
            most = sum((bound(part) for part in own), np.zeros(size, np.int64))
            left = np.flatnonzero(most)
            left = left[np.argsort(-most[left])]
            for some in (left[:k], left[k:]):  # the first ones raise the score that the others must reach
                some = some[most[some] >= -found[-1][0]] if len(found) == k else some
                if len(some):
                    scores = sum(score(part, some) for part in own)
                    some, scores = some[scores > 0], scores[scores > 0]
                    new = zip(scores.tolist(), names.take(pa.array(some)).to_pylist(), strict=True)
                    found[:] = heapq.nsmallest(k, [*found, *((-s, name is None, name) for s, name in new)], key=lambda f: f[:2] if f[1] else f)

    def run(batches):
        best, kind = [[] for _ in range(queries.size)], None
        for batch in batches:
            kind = batch.column(0).type
            for low, high, split in words.split_column(batch.column(1), words.non_alphanumeric()):
                best_of(batch.column(0).slice(low, high - low), split, best)
        if kind is not None:
            flat = [(q, *f) for q, found in enumerate(best) for f in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in flat], pa.int64()), pa.array([f[3] for f in flat], kind), pa.array([-f[1] for f in flat], pa.int64())],
                names=["query", "id", "score"])

    return run


def search(queries: DataFrame, docs: DataFrame, k: int = 20, query_id: str = "item_id", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query: ``(query_id, rank, id_col, score)``, best first from rank 1.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case; a query's repeated terms count repeatedly.  A term
    weighs more the fewer documents hold it, and its repeats in a document add less and less, the longer the document the less.
    Equal scores go by ascending document id, NULL last.  Documents without any of a query's terms don't rank, so a
    query that is NULL, empty or matches nothing has no rows.  Repeated rows of either table each count.
    """
    asked = queries.select(F.col(quoted(query_id)).alias("id"), F.col("text").cast("string").alias("text"))
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = stored(asked.repartition(size // QUERY_BYTES + 1).withColumn("pass", F.spark_partition_id()), "queries")
    found = None
    for number in range(size // QUERY_BYTES + 1):
        own = passes.where(F.col("pass") == number).toArrow()
        part = Queries.of(own["text"])
        if not len(part.terms):
            continue
        seen = {r["place"]: r["n"] for r in texts.select("text").mapInArrow(_count(part.terms), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect()}
        counts = Counts(seen.get(-1, 0), seen.get(-2, 0))
        rarity = [math.floor(1000 * math.log((2 * counts.documents + 2) / (2 * seen.get(place, 0) + 1))) for place in range(len(part.terms))]
        part.weights = np.array(rarity, np.int64)[part.term] * part.times
        ids = passes.sparkSession.createDataFrame(
            pa.table({"query": pa.array(range(own.num_rows), pa.int64()), "asked": own["id"]}))
        rows = texts.mapInArrow(_search(part, counts, k), T.StructType([T.StructField("query", T.LongType()), texts.schema["id"], T.StructField("score", T.LongType())]))
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(ids, "query")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        found = asked.select(F.col("id").alias("asked"), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("score")).where("false").join(texts.select("id").where("false"))
    return found.select(F.col("asked").alias(query_id), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The 20 stored documents that best match each benchmark item."""
    return search(spark.read.parquet(f"{base.rstrip('/')}/benchmark.parquet"), documents(spark, base))
