"""Prepare a document corpus for language-model training.

Five stages run in order; each reads what the stage before it kept:

1. quality: documents that the quality classifier rejects go.
2. lines: lines that many documents repeat go from all but one of them.
3. near duplicates: one document of each group of near copies stays.
4. benchmarks: documents that are largely benchmark text go.
5. tokens: each text becomes token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.bpe import encode_texts
from inspectra.llm.decontamination import find_contamination, is_contaminated
from inspectra.llm.line_dedup import drop_repeated_lines
from inspectra.llm.near_duplicates import near_duplicates
from inspectra.llm.quality import score_quality, stored_quality_model
from inspectra.llm.shared import documents, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely of poor quality than not."""
    model = stored_quality_model(spark, sf_dir, docs)
    return score_quality(docs, model, score_col="_quality").where("_quality >= 0.5").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines repeated across documents and bring ``n_chars`` up to date."""
    out = drop_repeated_lines(docs, lines_col="_lines", dropped_col="_lines_dropped")
    changed = F.when(F.col("_lines_dropped") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return out.withColumn("n_chars", changed).select(*docs.columns)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, the id and a hash of the text, which tells apart rows that share an id; NULL without an id."""
    return docs.withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("hash"))))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Drop the rows whose key is in ``dropped``; rows without an id stay."""
    keys = dropped.select("_row.doc_id", "_row.hash")
    return docs.join(keys, (docs["doc_id"] == keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["hash"]), "left_anti")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows without an id stay."""
    return _without(docs, near_duplicates(_with_row_key(docs), id_col="_row").where("_row > component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is shared with benchmark items; rows without an id stay."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, find_contamination(_with_row_key(docs), items, id_col="_row").where(is_contaminated()))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return encode_texts(docs).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmarks", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing each stage's result before the next one reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
