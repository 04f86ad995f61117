"""The conversation trie against a plain version, on made-up turns."""

from __future__ import annotations

import random

from inspectra.llm import conversation_trie
from tests.llm.plain_trie import ordered_turns, plain_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, `turns and more` int"


def trie(spark, rows):
    got = conversation_trie.conversation_trie(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert len(got) == len(set(got))
    return set(map(tuple, got))


def test_shared_openings_over_many_shards(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(400):  # few different made-up turns, so that many conversations share or repeat openings
        rows += [(conv, t, draw.choice(["user", None]), draw.choice(["", "a b", "c"])) for t in range(draw.choice([1, 2, 3, 3, 5]))]
    rows += [(conv, t, "user", "same made-up turn") for conv in range(1000, 1300) for t in range(3)]
    assert trie(spark, rows) == plain_trie(ordered_turns(rows))


def test_long_conversations_and_odd_rows(spark):
    long = [(1, t, "user", f"turn {t}") for t in range(75)] + [(2, t, "user", f"turn {t if t != 40 else 0}") for t in range(90)]
    odd = [(3, None, "user", "first"), (3, 0, None, None), (3, 0, None, None), (4, 5, "b", "tie"), (4, 5, "a", "tie"), (-7, 1, "user", "turn 0")]
    rows = long + odd
    assert trie(spark, [*rows, (None, 1, "user", "no conversation")]) == plain_trie(ordered_turns(rows))


def test_no_conversations(spark):
    assert trie(spark, []) == set()
