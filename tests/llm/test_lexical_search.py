"""Ranked search against scores worked out for every pair of query and document."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest

from inspectra.llm import lexical_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_search(queries, docs, k=20):
    """Rows (query, rank, document, score) over lists of (id, text)."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    number, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    found_in = Counter(term for _, c in held for term in c)
    out = []
    for query, text in queries:
        scores = []
        for doc, c in held:
            if c:
                length = 75 + 25 * sum(c.values()) * number // total
                score = sum(
                    math.floor(1000 * math.log((2 * number + 2) / (2 * found_in[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * length))
                    for t in terms(text))
                scores.append((-score, doc is None, doc))
        best = sorted((s for s in scores if s[0] < 0), key=lambda s: s[:2] if s[1] else s)[:k]
        out += [(query, rank, doc, -score) for rank, (score, _, doc) in enumerate(best, 1)]
    return out


def test_matches_scores_of_all_pairs(spark):
    draw = random.Random(4)
    vocabulary = [f"W{i}" for i in range(400)] + ["été", "中文", "x"]
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choices(vocabulary, weights=[1 / (i + 2) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(draw.choice([1, 5, 30, 300]))) for i in range(700)] + [(900 + i, "same words w1 w2") for i in range(40)]
    docs += [(None, text(30)), (None, None), (5000, ""), (5001, " .,"), (5002, "w3 " * 20_000), (3, text(30)), (3, text(30))]
    queries = [(i, text(draw.choice([1, 3, 20]))) for i in range(25)] + [(50, None), (51, ""), (52, "unheard"), (None, "w1"), (53, "same same w2"), (54, " ".join(vocabulary * 12))]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    stored = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, `a blank` string").repartition(3)
    got = sorted(map(tuple, lexical_search.search(asked, stored).collect()), key=str)
    assert got == sorted(plain_search(queries, docs), key=str)


def test_several_passes_give_the_same(spark, monkeypatch):
    queries, docs = [(i, f"a{i} b") for i in range(9)], [(i, f"a{i % 9} b c") for i in range(60)]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 10)
    got = lexical_search.search(spark.createDataFrame(queries, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string"), k=3)
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(queries, docs, 3))


@pytest.mark.parametrize("side", ["queries", "documents", "both"])
def test_empty_tables(spark, side):
    queries = spark.createDataFrame([] if side != "documents" else [(1, "a")], "item_id long, text string")
    docs = spark.createDataFrame([] if side != "queries" else [(1, "a")], "doc_id long, text string")
    got = lexical_search.search(queries, docs)
    assert got.columns == ["item_id", "rank", "doc_id", "score"] and got.count() == 0


def test_stored_tables(spark, sf0001):
    rows = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]
    got = sorted(map(tuple, lexical_search.benchmark_matches(spark, sf0001).collect()))
    assert got == sorted(plain_search(rows("benchmark", "item_id"), rows("documents", "doc_id")))
