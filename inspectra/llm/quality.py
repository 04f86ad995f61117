"""Quality classifier: learned vectors of hashed words and character n-grams, averaged per document.

The model is a shallow network in the manner of subword embeddings: each word and
each run of four bytes picks a vector by hash, a document is the mean of its
vectors, and a softmax over that mean gives the probability of each class.
Training is plain stochastic gradient descent on a bounded labelled sample;
scoring reads one number per feature, as the output layer is linear.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import words
from inspectra.llm.shared import documents, with_derived

#: Hash slots of word and byte-run features together.
SLOTS = 1 << 17


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all features of some texts, text by text, and how many each text has."""
    start, end = int(offsets[0]), int(offsets[-1])
    part, at = data[start:end].astype(np.uint64), offsets - start
    runs = np.maximum(np.diff(at) - 3, 0)
    code = np.zeros(max(len(part) - 3, 0), np.uint64)
    for j in range(4):
        code = code << np.uint64(8) | part[j : j + len(code)]
    ends = np.concatenate(([0], np.cumsum(runs)))
    code = code[np.repeat(at[:-1] - ends[:-1], runs) + np.arange(ends[-1])]
    split = words.split(data, offsets, words.white_space())
    owner = np.concatenate((np.repeat(np.arange(len(runs)), runs), np.repeat(np.arange(len(runs)), np.diff(split.first))))
    slots = np.concatenate((words.mix(code), split.hashes)) & np.uint64(SLOTS - 1)
    return slots.astype(np.int64)[np.argsort(owner, kind="stable")], runs + np.diff(split.first)


class QualityModel:
    """Weight of each feature slot for the class 1 against 0, and the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each text; a text without features gets the bias alone."""
        slots, counts = features(data, offsets)
        sums = np.concatenate(([0.0], np.cumsum(self.weights[slots], dtype=np.float64)))
        ends = np.concatenate(([0], np.cumsum(counts)))
        mean = (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(counts, 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -500, 500)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 16, epochs: int = 12, rate: float = 0.5,
        seed: int = 7) -> QualityModel:
    """Train on documents given as distinct slots and their shares of the document.

    Classes weigh the same in total, however many documents each has.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (SLOTS, size)).astype(np.float32)
    output, bias = random.uniform(-0.5, 0.5, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    target = np.eye(2, dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(rows)):
            slots, share = rows[i]
            mean = share @ vectors[slots]
            logits = mean @ output + bias
            odds = np.exp(logits - logits.max())
            error = (odds / odds.sum() - target[i]) * min(weight[labels[i]], 10)
            back = output @ error
            output -= step * 0.1 * np.outer(mean, error)
            bias -= step * 0.1 * error
            # A slot's share is small; scaled by the number of slots, common features learn at the full rate.
            vectors[slots] -= step * np.outer(share * min(len(slots), 200), back)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0])


def _sample_features(batches):
    for batch in batches:
        data, offsets = words.buffers(batch.column(1))
        for low, high in words.chunks(offsets):
            slots, counts = features(data, offsets[low : high + 1])
            rows = [np.unique(x, return_counts=True) for x in np.split(slots, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                 pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32()))], names=["label", "slots", "counts"])


def train_quality_model(labelled: DataFrame, label_col: str = "label", text_col: str = "text") -> QualityModel:
    """Fit on all rows of ``labelled`` (label 0 or 1 and text), which come to the driver as feature counts.

    The caller bounds the number of rows.  Rows with another or no label and texts without features are skipped;
    without rows the model scores everything 0.5.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("string").alias("text"))
    table = rows.mapInArrow(_sample_features, "label int, slots array<int>, counts array<int>").toArrow()
    found = []
    for label, slots, counts in zip(*(table[c] for c in ("label", "slots", "counts")), strict=True):
        if len(slots.values):
            count = counts.values.to_numpy().astype(np.float32)
            found.append((slots.values.to_numpy(), count / count.sum(), label.as_py()))
    found.sort(key=lambda r: (r[2], len(r[0]), r[0].tobytes(), r[1].tobytes()))  # the same sample gives the same model
    return fit([r[:2] for r in found], np.array([r[2] for r in found], np.int64))


def _score(model: QualityModel):
    def run(batches):
        for batch in batches:
            data, offsets = words.buffers(batch.column(1))
            scores = [model.score(data, offsets[low : high + 1]) for low, high in words.chunks(offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores) if scores else np.zeros(0))], names=["row", "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is of good quality; NULL and empty texts get the model's bias.

    An existing ``score_col`` is replaced.
    """
    return with_derived(docs, score_col, F.col(text_col).cast("string"), _score(model), "score double")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of all ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def stored_quality_model(spark: SparkSession, base: str, docs: DataFrame, sample: int = 5000) -> QualityModel:
    """Train on at most ``sample`` labelled documents, drawn by hash from those not held out."""
    labels = spark.read.parquet(f"{base.rstrip('/')}/labels.parquet")
    drawn = (
        labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", F.col("quality").alias("label"))
    )
    return train_quality_model(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and verdict for every stored document."""
    docs = documents(spark, base).select("doc_id", "text")
    scored = score_quality(docs, stored_quality_model(spark, base, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
