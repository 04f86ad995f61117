"""Exact deduplication that shuffles only documents that may have a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.shared import ROW_BITS, documents, rejoin, sha256, stored


#: Bits of the filter for each row, and the least and most bits it may have (the most take 64 MB).
BITS_PER_ROW, LEAST_BITS, MOST_BITS = 16, 1 << 20, 1 << 29


def filter_size(rows: int) -> int:
    """Bits of the filter for a number of rows: a power of two."""
    return min(max(1 << (BITS_PER_ROW * rows - 1).bit_length(), LEAST_BITS), MOST_BITS) if rows else LEAST_BITS


def suspects_marked(digests: DataFrame, filter_bits: int) -> DataFrame:
    """Add ``suspect``: whether the row's ``digest`` may occur more than once."""
    place = F.xxhash64("digest").bitwiseAND(F.lit(filter_bits - 1))
    placed = digests.withColumn("slice", F.shiftright(place, 15)).withColumn("bit", place.bitwiseAND(F.lit(ROW_BITS - 1)))
    repeated = (
        placed.groupBy("slice", "bit").agg(F.count("*").alias("n")).where("n > 1")
        .groupBy("slice").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    byte = F.conv(F.hex(F.substring("bits", F.shiftright("bit", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    mask = F.call_function("shiftleft", F.lit(1), F.col("bit").bitwiseAND(F.lit(7)).cast("int"))
    return placed.join(F.broadcast(repeated), "slice", "left").select(
        *digests.columns, F.coalesce(byte.bitwiseAND(mask) != 0, F.lit(False)).alias("suspect"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int | None = None) -> DataFrame:
    """Name the row that stays for each document among those with the same text.

    Texts are equal when they are identical without ASCII white space.  The
    longest original text stays, then the smallest id.  Returns one row per input row: the
    id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without white space).

    The first pass marks, in a Bloom filter of ``filter_bits`` bits (a power of two, by default
    sized by the number of rows), the hash positions that more than one row takes.  The second
    tests every row: those at a marked position are grouped by digest, the rest pass straight
    through.  The filter has a largest size, so it can be broadcast for any input; a fuller
    filter only sends more rows to the grouping.

    NULL counts as empty text.  An id comes before a NULL one among equally long texts.
    Rows that repeat both id and text stay or go together; of rows that repeat the id and
    differ in white space, one text stays.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    digests = stored(
        docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("chars"), F.xxhash64(text).alias("original"),
                    sha256(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "")).alias("digest")),
        "text-digests",
    )
    tested = suspects_marked(digests, filter_bits or filter_size(digests.count()))
    alone = tested.where(~F.col("suspect")).select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    suspects = tested.where("suspect")
    order = F.struct((-F.col("chars")).alias("order"), F.col("id").isNull().alias("unnamed"), F.col("id").alias("id"), F.col("original").alias("original"))
    groups = suspects.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
    grouped = rejoin(suspects, groups, ["digest"]).select(
        "id", "digest", F.col("first.id").alias("keep_id"), "group_size", order.eqNullSafe(F.col("first")).alias("kept"))
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def exact_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """For every stored document, the copy that stays and how many copies there are."""
    return exact_duplicates(documents(spark, base))
