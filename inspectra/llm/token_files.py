"""Token ids of a corpus in binary segments, with Elias-Fano coded document boundaries.

A segment holds the ids of consecutive documents as one array of 16- or 32-bit
numbers.  Where documents begin is stored in little more than two bits a document plus the
low bits of each offset, and any one boundary is found without reading the
others.  Segments are rows of a Parquet table, so writes commit as a whole and any
Hadoop file system can hold them; ``Segment`` reads the bytes of one.

Layout, little-endian: magic ``EFT1``, id width in bytes (u4), documents (u8), ids (u8), low bits (u4),
bytes of the upper part (u4), bytes of the lower part (u4), one u4 sample for every ``SAMPLE`` boundaries,
upper part, lower part, ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inspectra.llm import words
from inspectra.llm.bpe import codec, vocabulary
from inspectra.llm.shared import documents
from inspectra.session import new_work_dir

#: Ids after which a segment is closed; a document is never cut.
SEGMENT_IDS = 1 << 20
#: Boundaries between two samples of the select structure.
SAMPLE = 64

_HEAD = struct.Struct("<4sIQQIII")


def pack(ids: np.ndarray, bounds: np.ndarray, width: int) -> bytes:
    """One segment: document ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""
    count, total = len(bounds), int(bounds[-1])
    low_bits = max(0, (total // count).bit_length() - 1) if total else 0
    ones = (bounds >> low_bits) + np.arange(count)
    upper = np.zeros(int(ones[-1]) + 1, np.uint8)
    upper[ones] = 1
    lower = (bounds[:, None] >> np.arange(low_bits)) & 1
    upper, lower = (np.packbits(x.astype(np.uint8).reshape(-1), bitorder="little").tobytes() for x in (upper, lower))
    head = _HEAD.pack(b"EFT1", width, count - 1, total, low_bits, len(upper), len(lower))
    return b"".join((head, ones[::SAMPLE].astype("<u4").tobytes(), upper, lower, ids.astype(f"<u{width}").tobytes()))


class Segment:
    """Reader of one segment."""

    def __init__(self, data: bytes):
        magic, width, self.documents, self.total, self.low_bits, upper, lower = _HEAD.unpack_from(data)
        if magic != b"EFT1":
            raise ValueError("not a token segment")
        at = _HEAD.size
        self.samples = np.frombuffer(data, "<u4", self.documents // SAMPLE + 1, at)
        at += 4 * len(self.samples)
        self.upper = np.frombuffer(data, np.uint8, upper, at)
        self.lower = np.frombuffer(data, np.uint8, lower, at + upper)
        self.ids = np.frombuffer(data, f"<u{width}", self.total, at + upper + lower)

    def bound(self, i: int) -> int:
        """Number of ids before document ``i``; ``i`` may be the number of documents."""
        seen, start = i % SAMPLE, int(self.samples[i // SAMPLE])
        byte = start // 8
        ones = np.flatnonzero(np.unpackbits(self.upper[byte : byte + 32], bitorder="little")[start % 8 :])
        size = 32
        while len(ones) <= seen:
            size *= 2
            ones = np.flatnonzero(np.unpackbits(self.upper[byte : byte + size], bitorder="little")[start % 8 :])
        high = start + int(ones[seen]) - i
        bits = np.arange(i * self.low_bits, (i + 1) * self.low_bits)
        low = (self.lower[bits // 8] >> (bits % 8)) & 1
        return (high << self.low_bits) + int((low.astype(np.int64) << np.arange(self.low_bits)).sum())

    def bounds(self) -> np.ndarray:
        """All boundaries, the end of the last document included."""
        count = self.documents + 1
        high = np.flatnonzero(np.unpackbits(self.upper, bitorder="little"))[:count] - np.arange(count)
        low = np.unpackbits(self.lower, bitorder="little")[: count * self.low_bits].reshape(count, self.low_bits)
        return (high << self.low_bits) + (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def document(self, i: int) -> np.ndarray:
        """Ids of one document."""
        return self.ids[self.bound(i) : self.bound(i + 1)]


def _segments(source: str, end_id: int | None):
    def run(batches):
        own = codec(source)
        width = 2 if len(own.tokens) <= 1 << 16 else 4
        shard, before, names, ids, sizes, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def close():
            bounds = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([before]), pa.array([held]),
                 pa.ListArray.from_arrays(pa.array([0, len(bounds) - 1], pa.int32()), pa.concat_arrays(names)),
                 pa.array([pack(np.concatenate(ids), bounds, width)], pa.binary())],
                names=["shard", "ids_before", "n_ids", "documents", "segment"])

        for batch in batches:
            data, offsets = words.buffers(batch.column(1))
            for low, high in words.chunks(offsets):
                some, first = own.encode(data, offsets[low : high + 1])
                if end_id is not None:
                    some = np.insert(some, first[1:], end_id)
                    first = first + np.arange(len(first))
                names.append(batch.column(0).slice(low, high - low))
                ids.append(some)
                sizes.append(np.diff(first))
                held += len(some)
                if held >= SEGMENT_IDS:
                    yield close()
                    before, names, ids, sizes, held = before + held, [], [], [], 0
        if sizes:
            yield close()

    return run


def write_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int | None = 0,
                 vocabulary_path: str | None = None) -> None:
    """Encode whole texts and write their ids, in ascending order of ``id_col``, as a table of segments at ``path``.

    ``end_id`` follows each document's ids.  NULL and empty texts have no other ids.
    NULL ids come first; rows with one id follow each other in no set
    order.  An empty input writes an empty table.
    """
    source = vocabulary(vocabulary_path)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(
        _segments(source, end_id),
        f"shard int, ids_before long, n_ids long, documents array<{kind}>, segment binary").write.parquet(path)


def _read(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            segment = Segment(batch.column(3)[i].as_py())
            bounds = segment.bounds()
            names = batch.column(2)[i].values
            base = batch.column(1)[i].as_py()
            for low in range(0, segment.documents, 10_000):
                at = bounds[low : low + 10_001]
                lists = pa.ListArray.from_arrays(pa.array((at - at[0]).astype(np.int32)), pa.array(segment.ids[at[0] : at[-1]].astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(lists), batch.column(0)[i].as_py(), np.int32)), pa.array(base + at[:-1]), names.slice(low, len(lists)), lists],
                    names=["shard", "ids_before", "id", "token_ids"])


def _summarise(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            segment = Segment(batch.column(3)[i].as_py())
            bounds = segment.bounds()
            checks = [zlib.crc32(segment.ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(segment.documents, batch.column(0)[i].as_py(), np.int32)), pa.array(batch.column(1)[i].as_py() + bounds[:-1]),
                 batch.column(2)[i].values, pa.array(np.diff(bounds)), pa.array(checks, pa.int64())],
                names=["shard", "ids_before", "id", "n_tokens", "ids_crc32"])


def _placed(spark: SparkSession, path: str, run, columns: str) -> DataFrame:
    """Rows of a segment table with ``start``, the ids of all documents before."""
    table = spark.read.parquet(path)
    kind = table.schema["documents"].dataType.elementType.simpleString()
    rows = table.select("shard", "ids_before", "documents", "segment").mapInArrow(run, f"shard int, ids_before long, id {kind}, {columns}")
    # One row for each partition written, so one task can add them up.
    shards = table.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    return rows.join(F.broadcast(shards), "shard").withColumn("start", F.col("base") + F.col("ids_before")).drop("shard", "base", "ids_before")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a segment table: ``id``, ``token_ids`` and ``start`` (ids of all documents before)."""
    return _placed(spark, path, _read, "token_ids array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of each document in a segment table, to verify a copy of it."""
    return _placed(spark, path, _summarise, "n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of all stored documents as segments, read them back and report each document's place and checksum."""
    path = new_work_dir(spark, "token-segments")
    write_tokens(documents(spark, base), path)
    return token_checksums(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
