"""Katz backoff language model, counted over a whole corpus and kept in tables.

A word pair seen in training, be it once, has its Good-Turing discounted relative
frequency; the probability that this leaves a context goes to all other words,
in proportion to their single-word probability.  Backoff weights are worked out from
the table itself, so each context's probabilities sum to exactly one.

The log probability of a text is a sum over its words and its known pairs: a word
adds its own log probability and its backoff weight as a context, and a known pair
adds the difference to that.  Scoring therefore looks up single keys.  Keys with more than a fixed
share of all tokens, of which there can only be so many, are held by every task; the others are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import words
from inspectra.llm.shared import bitmap, documents, found, rejoin, stored

#: Words of at least this share of all tokens are frequent contexts, whose pairs are dealt into parts.
FREQUENT = 1 / (1 << 17)
#: Words and pairs of at least this share are held by every task; there are at most twice as many as its inverse (96 MB).
HELD = 1 / (1 << 21)
#: Bits of the bitmap of known pairs.
BITS = 1 << 27
#: Pairs seen more often than this keep their count, less half a one.
DISCOUNTED = 5
#: Parts into which the pairs of a frequent context are dealt.
PARTS = 256

_START, _END = np.uint64(0x0123456789ABCDEF), np.uint64(0x1F2E3D4C5B6A7988)


@dataclass
class LanguageModel:
    """Model tables: ``entries(key, gain, base)`` per word and pair, and what all texts share.

    ``base`` is below 0 for words and 0 for pairs.
    """

    entries: DataFrame
    pairs: np.ndarray
    frequent: np.ndarray
    start: float
    unseen: float
    tokens: int


def _tokens(split: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text and one end, the word before each, and where each text begins."""
    token = np.insert(split.hashes, split.first[1:], _END)
    first = split.first + np.arange(len(split.first))
    before = np.concatenate(([_START], token[:-1])) if len(token) else token
    before[first[:-1]] = _START
    return token, before, first


def _pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return words.mix(before * np.uint64(0x9FB21C651E98DF25) + token)


def _count_words(batches):
    for batch in batches:
        found_ = [_tokens(split)[0] for _, _, split in words.split_column(batch.column(0), words.white_space())]
        if found_:
            token, n = np.unique(np.concatenate(found_), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], names=["word", "n"])


def _count_pairs(frequent: np.ndarray):
    """Successors of each word in a batch, as one row of lists for each context and part."""

    def run(batches):
        for batch in batches:
            parts = [_tokens(split)[:2] for _, _, split in words.split_column(batch.column(0), words.white_space())]
            if not parts:
                continue
            token, before = (np.concatenate(x) for x in zip(*parts, strict=True))
            # Words become small numbers in the order of their parts, so that one plain sort groups the pairs.
            turned, number = np.unique(np.append(token, _START) << np.uint64(56) | np.append(token, _START) >> np.uint64(8), return_inverse=True)
            word = turned << np.uint64(8) | turned >> np.uint64(56)
            first = before == _START
            context = np.where(first, number[-1], np.roll(number[:-1], 1))
            pair, n = np.unique(context << 32 | number[:-1], return_counts=True)
            context, token = pair >> 32, word[pair & 0xFFFFFFFF]
            part = np.where(np.isin(word, frequent)[context], token & np.uint64(PARTS - 1), np.uint64(0))
            before = word[context]
            row = np.ones(len(token), bool)
            row[1:] = (before[1:] != before[:-1]) | (part[1:] != part[:-1])
            start = np.flatnonzero(row)
            ends = pa.array(np.append(start, len(token)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(before[start].view(np.int64)), pa.array(part[start].astype(np.int32)),
                 pa.ListArray.from_arrays(ends, pa.array(token.view(np.int64))), pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32)))],
                names=["context", "part", "words", "counts"])

    return run


def _name_pairs(batches):
    for batch in batches:
        before, token = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_pair_keys(before, token).view(np.int64))], names=[*batch.schema.names, "key"])


def discounts(seen: dict[int, int]) -> dict[int, float]:
    """Share that a pair seen up to ``DISCOUNTED`` times keeps, from the number of pairs seen once, twice and so on."""
    k, out = DISCOUNTED, {}
    tail = (k + 1) * seen.get(k + 1, 0) / max(seen.get(1, 0), 1)
    for r in range(1, k + 1):
        better = (r + 1) * seen.get(r + 1, 0) / max(seen.get(r, 0), 1) / r
        share = (better - tail) / (1 - tail) if tail < 1 else 0.0
        out[r] = share if 0 < share < 1 else (r - 0.5) / r  # too few pairs to estimate from
    return out


def train_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count words and word pairs of all texts and work out the model's tables.

    Words are runs without ASCII white space, A-Z in lower case, and an end closes each
    text.  NULL counts as an empty text, which is just an end.  Without rows every token has probability one.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counted = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = total + 0.5 * (distinct + 1)
    frequent = counted.where(F.col("n") >= max(total * FREQUENT, 2)).select("word").toArrow()["word"].to_numpy().view(np.uint64)

    lists = texts.mapInArrow(_count_pairs(np.append(frequent, _START)), "context long, part int, words array<long>, counts array<int>")
    seen_pairs = (
        lists.repartition("context", "part")
        .select("context", "part", F.explode(F.arrays_zip("words", "counts")).alias("next"))
        .groupBy("context", "part", F.col("next.words").alias("word")).agg(F.sum("next.counts").alias("n"))
        .select("context", "word", "n"))
    pairs = stored(rejoin(seen_pairs, counted.select("word", F.col("n").alias("word_n")), ["word"]), "pair-counts")
    seen = {r["n"]: r["pairs"] for r in pairs.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("pairs")).collect()}
    kept = F.col("n") - 0.5
    for r, share in discounts(seen).items():
        kept = F.when(F.col("n") == r, r * share).otherwise(kept)

    single = lambda n: (F.col(n) + 0.5) / size
    first = counted.where(F.col("word") == int(_END.view(np.int64))).select(F.lit(int(_START.view(np.int64))).alias("context"), "n")
    contexts = counted.select(F.col("word").alias("context"), "n").unionByName(first).withColumnRenamed("n", "context_n")
    sums = pairs.groupBy("context").agg(F.sum(kept).alias("kept"), F.sum(single("word_n")).alias("single"))
    backoff = stored(
        sums.join(contexts, "context").select("context", "context_n", ((1 - F.col("kept") / F.col("context_n")) / (1 - F.col("single"))).alias("backoff")),
        "backoff-weights")

    gain = F.log10(kept / F.col("context_n") / (F.col("backoff") * single("word_n")))
    named = rejoin(pairs, backoff, ["context"]).select("context", "word", "n", gain.alias("gain")).mapInArrow(
        _name_pairs, "context long, word long, n long, gain double, key long")
    alone = counted.join(backoff, counted["word"] == backoff["context"], "left").select(
        F.col("word").alias("key"), "n", (F.log10(single("n")) + F.log10(F.coalesce("backoff", F.lit(1.0)))).alias("gain"),
        F.log10(single("n")).alias("base"))
    entries = stored(alone.unionByName(named.select("key", "n", "gain", F.lit(0.0).alias("base"))), "model-entries")
    often = max(total * HELD, 2)
    rare = entries.where(F.col("n") < often)
    top = entries.where(F.col("n") >= often).select("key", "gain", "base").toArrow()
    table = np.zeros(top.num_rows, [("key", np.uint64), ("gain", float), ("base", float)])
    for name in table.dtype.names:
        table[name] = top[name].to_numpy().view(np.uint64) if name == "key" else top[name].to_numpy()
    start = backoff.where(F.col("context") == int(_START.view(np.int64))).first()
    return LanguageModel(
        entries=rare.drop("n"), pairs=bitmap(rare.where("base = 0"), "key", BITS),
        frequent=np.sort(table, order="key"), start=float(np.log10(start["backoff"])) if start else 0.0,
        unseen=float(np.log10(0.5 / size)), tokens=int(total))


def _look_up(pairs: np.ndarray, frequent: np.ndarray, unseen: float):
    """One row per text with its number of tokens and its sums over frequent keys, and one per other key to look up.

    Rows of the second kind have no tokens, and the values that count if the model doesn't have the key.
    """
    keys = np.append(frequent["key"], np.uint64(0xFFFFFFFFFFFFFFFF))
    gain, base = (np.append(frequent[c], 0) for c in ("gain", "base"))

    def run(batches):
        for batch in batches:
            for low, high, split in words.split_column(batch.column(2), words.white_space()):
                token, before, first = _tokens(split)
                texts = np.arange(low, high)
                sums = np.zeros((3, high - low))
                # Rows of texts need no look-up; their keys only spread them over the tasks of the join.
                spread = batch.column(1).slice(low, high - low).to_numpy().astype(np.uint64) ^ (texts.astype(np.uint64) << np.uint64(32))
                owner, key, none = [texts], [words.mix(spread)], []
                for names, is_word in ((token, True), (_pair_keys(before, token), False)):
                    once, again = np.unique(names, return_inverse=True)
                    at = np.searchsorted(keys[:-1], once)
                    at = np.where(keys[at] == once, at, len(keys) - 1)[again]
                    hit = at < len(keys) - 1
                    for k, value in enumerate((gain[at], base[at], hit & is_word)):
                        sums[k] += np.add.reduceat(value.astype(float), first[:-1])
                    rest = np.flatnonzero(~hit if is_word else ~hit & found(pairs, names))
                    owner.append(low + np.searchsorted(first, rest, side="right") - 1)
                    key.append(names[rest])
                    none.append(np.full(len(rest), unseen if is_word else 0.0))
                owner, none = pa.array(np.concatenate(owner)), np.concatenate(none)
                more = np.zeros(len(none), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(np.concatenate(key).view(np.int64)),
                     pa.array(np.concatenate((np.diff(first), more))), pa.array(np.concatenate((sums[2].astype(np.int64), more))),
                     pa.array(np.concatenate((sums[0], none))), pa.array(np.concatenate((sums[1], none)))],
                    names=["id", "text", "key", "n_tokens", "n_known", "own_gain", "own_base"])

    return run


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each whole text.

    Returns one row per input row, repeated rows included: the id, ``n_tokens`` (words and the
    end), ``n_known`` (of those, tokens met in training), ``base_score`` (words taken singly)
    and ``score`` (the backoff model).  NULL and empty texts are just an end.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text).alias("hash"), text.alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    looked_up = texts.mapInArrow(
        _look_up(model.pairs, model.frequent, model.unseen),
        f"id {kind}, text int, key long, n_tokens long, n_known long, own_gain double, own_base double")
    is_text = F.col("n_tokens") > 0
    value = lambda c: F.when(is_text, F.col(f"own_{c}")).otherwise(F.coalesce(c, f"own_{c}"))
    # Repeated rows fall into one group, whose sums are as many times too large.
    summed = looked_up.join(model.entries, "key", "left").groupBy("id", "text").agg(
        F.count_if(is_text).alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.when(is_text, F.col("n_known")).otherwise((F.coalesce("base", F.lit(0.0)) < 0).cast("long"))).alias("n_known"),
        F.sum(value("base")).alias("base"), F.sum(value("gain")).alias("gain"))
    each = lambda c: F.col(c) / F.col("copies")
    return summed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias(id_col), each("n_tokens").cast("long").alias("n_tokens"), each("n_known").cast("long").alias("n_known"),
        each("base").alias("base_score"), (each("gain") + model.start).alias("score"))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all ids that the model doesn't learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def language_model_report(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every stored document under a model of four fifths of them."""
    docs = documents(spark, base).select("doc_id", "text")
    model = train_language_model(docs.where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
