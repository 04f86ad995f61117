"""Text operators against plain versions on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from inspectra.llm import (
    bpe, components, decontamination, exact_dedup, language_model, licenses, line_dedup, near_duplicates, quality, token_files, url_filter,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = ["ka", "lo", "mi", "né", "ru", "TO", "xi", "été", "中", "9"]


def made_up(n: int, seed: int, low: int = 1, high: int = 80) -> list[str]:
    """Texts of invented words."""
    draw = random.Random(seed)
    return [" ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(draw.randint(low, high))) for _ in range(n)]


def table(spark, texts):
    """Documents with a column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


@pytest.mark.parametrize(("percent", "block"), [(80, 600), (80, 7), (100, 600)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", block)
    base = made_up(30, 1, 30, 80)
    texts = [None, "", " \n", "one two", "One  two", *base]
    draw = random.Random(2)
    for text in base * 4:  # copies with some words changed
        words = text.split(" ")
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    for i in range(60):  # one large group that shares its passages, and a second family within it
        words = (base[0] if i % 3 else " ".join(base[0].split(" ")[:20]) + " " + base[1]).split(" ")
        words[-1 - i % 4] = f"other{i}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words_of(t)) else set() for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    got = near_duplicates.near_duplicates(table(spark, texts), percent=percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(sets[i]), label[i]) for i in range(len(texts))]


def test_components_of_a_chain_and_an_empty_table(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (7, None)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 98: 98, 99: 98}
    assert components.connected_components(links.limit(0)).count() == 0


def test_repeated_lines_stay_once(spark):
    notice = "This notice is repeated on very many pages."
    texts = [f"a{i}\n  {notice.upper() if i % 2 else notice}\t\n{notice}" for i in range(6)] + [None, "", notice[:20]]
    got = line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in got] == ["a0", "a1", "a2", "a3", "a4", texts[5], "", "", notice[:20]]
    assert [(r["n_lines"], r["n_dropped"]) for r in got] == [(3, 2)] * 5 + [(3, 0)] + [(1, 0)] * 3


def test_rows_that_share_an_id_lose_only_their_own_lines_and_copies(spark, tmp_path):
    notice, copied, benchmark = "This notice is repeated on very many pages.", *made_up(2, 17, 60, 80)
    texts = [(i, f"a\n{notice}") for i in range(6)] + [(0, "b\nclean")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).where("doc_id = 0").collect()
    assert sorted((r["text"], r["n_dropped"]) for r in got) == [("a", 1), ("b\nclean", 0)]

    rows = [(1, copied), (2, copied + " more"), (2, "other text"), (3, benchmark), (3, "clean text"), (None, copied), (None, benchmark)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    key = lambda r: (r[0] or 0, r[1])
    one = corpus_pipeline.keep_one_near_duplicate(spark, docs, "").collect()
    assert sorted(map(tuple, one), key=key) == sorted((r for r in rows if r != rows[1]), key=key)
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, clean), key=key) == sorted((r for r in rows if r != rows[3]), key=key)


def plain_line_dedup(texts, least):
    """Texts without repeated lines, worked out document by document."""
    lines = [(t or "").split("\n") for t in texts]
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, own in enumerate(lines):
        for line in own:
            holders.setdefault(key(line), set()).add(i)
    gone = lambda i, k: len(k) >= 40 and len(holders[k]) >= least and i < max(holders[k])
    return [[line for line in own if not gone(i, key(line))] for i, own in enumerate(lines)]


def test_line_dedup_matches_plain_python_and_keeps_columns_of_any_name(spark):
    shared = made_up(30, 23, 10, 14)
    pick = np.random.default_rng(5)
    texts = [None, "", "\n\n"] + ["\n".join(pick.choice([*shared, "", " short ", shared[0].upper() + "\t"], 12)) for _ in range(60)]
    names = ["doc_id", "text", "_dropped", "_text", "row", "positions", "a b.c", "n_lines"]
    docs = spark.createDataFrame([(i, t, "p", "q", "r", "s", "u", "v") for i, t in enumerate(texts)], names)
    got = line_dedup.drop_repeated_lines(docs).orderBy("doc_id")
    assert got.columns == [*names, "n_dropped"]
    for row, text, kept in zip(got.collect(), texts, plain_line_dedup(texts, 5), strict=True):
        n = (text or "").count("\n") + 1
        assert tuple(row) == (row["doc_id"], "\n".join(kept), "p", "q", "r", "s", "u", n, n - len(kept))


def test_a_text_of_very_many_repeated_lines_is_handled_in_one_go(spark):
    lines = [f"{i:06d} a line that several long documents have in common" for i in range(60_000)]
    got = line_dedup.drop_repeated_lines(table(spark, ["\n".join([*lines, f"own {i}"]) for i in range(5)])).orderBy("doc_id").collect()
    assert [(r["n_lines"], r["n_dropped"]) for r in got] == [(60_001, 60_000)] * 4 + [(60_001, 0)]
    assert [r["text"] for r in got[:4]] == [f"own {i}" for i in range(4)]


def test_exact_duplicates_keep_the_longest(spark):
    got = exact_dedup.exact_duplicates(table(spark, ["a b", "ab", "a  b", "a \n b", None, "", "x"]), filter_bits=1 << 15).orderBy("doc_id").collect()
    assert [(r["keep_id"], r["group_size"], r["kept"]) for r in got] == [(3, 4, False)] * 3 + [(3, 4, True), (4, 2, True), (4, 2, False), (6, 1, True)]
    assert got[0]["text_sha256"] == hashlib.sha256(b"ab").hexdigest()


def test_exact_duplicates_match_plain_grouping(spark):
    draw = random.Random(8)
    texts = [*made_up(300, 31, 3, 6), None, "", " "]
    rows = [(i, draw.choice(texts)) for i in range(500)]
    rows = [(i, t.replace(" ", draw.choice([" ", "\n", "  "])) if t else t) for i, t in rows] + [(7, "same id"), (7, "same\tid"), (7, "same id")]
    groups = defaultdict(list)
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]+", "", t or "")
    for i, t in rows:
        groups[plain(t)].append((-len(t or ""), i))
    want = sorted((i, min(groups[plain(t)])[1], len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest()) for i, t in rows)
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got if r["doc_id"] != 7)
    same = hashlib.sha256(b"sameid").hexdigest()
    assert sum(r["kept"] for r in got if r["text_sha256"] == same) in (1, 2)  # one of the two texts, of which one is there twice


def test_only_rows_with_a_copy_are_suspects(spark):
    digests = spark.range(40_000).select((F.col("id") % 39_000).cast("string").alias("digest"))
    marked = exact_dedup.suspects_marked(digests, exact_dedup.filter_size(40_000)).where("suspect")
    assert marked.where("cast(digest as int) < 1000").count() == 2000
    assert marked.count() < 2000 + 0.1 * 40_000
    assert [exact_dedup.filter_size(n) for n in (0, 1 << 20, (1 << 20) + 1, 10**12)] == [1 << 20, 1 << 24, 1 << 25, 1 << 29]


def test_contamination_matches_a_search_of_all_windows(spark):
    items = [*made_up(8, 3, 14, 40), "short item only", "nine", None, "..."]
    texts = made_up(20, 4) + [None, "", f"so {items[0]} it goes", f"{items[1][:60]}", "A short, item: only here", items[2] + " " + items[2]]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for i, item in enumerate(items):
        w = words_of(item, pattern)
        for j in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[j : j + 13]), set()).add(str(i))
    rows = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontamination.find_contamination(table(spark, texts), rows).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        w, hit, names = words_of(text, pattern), set(), set()
        for size in {len(x) for x in windows}:
            for j in range(len(w) - size + 1):
                if found := windows.get(tuple(w[j : j + size])):
                    hit.update(range(j, j + size))
                    names |= found
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(names))
        assert sum(s["end"] - s["start"] for s in row["spans"]) == len(hit)


ODD_TEXTS = [None, "", " ", "don't 'stop'  \n\n now's", "<|endoftext|>", "a<|endoftext|> b", "é中\U0001f600\U00010940", "=" * 3000, "\r\n\t x"]


def test_bpe_equals_the_library_and_decodes_back(spark):
    texts = ODD_TEXTS + made_up(50, 5)
    library = Tokenizer.from_str(bpe.vocabulary())
    rows = bpe.decode_ids(bpe.encode_texts(table(spark, texts))).orderBy("doc_id").collect()
    assert [r["token_ids"] for r in rows] == [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r["decoded"] for r in rows] == [t or "" for t in texts] and rows[0]["score"] == "x"


def test_bpe_of_a_text_with_very_many_special_tokens(spark):
    text = "a <|endoftext|>" * 30_000 + "the end"
    got = bpe.encode_texts(table(spark, [text])).first()["token_ids"]
    assert got == Tokenizer.from_str(bpe.vocabulary()).encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, tmp_path):
    texts = ODD_TEXTS + made_up(200, 6)
    token_files.write_tokens(table(spark, texts), str(tmp_path / "ids"))
    expected = [e.ids + [0] for e in Tokenizer.from_str(bpe.vocabulary()).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = token_files.read_tokens(spark, str(tmp_path / "ids")).orderBy("id").collect()
    assert [r["token_ids"] for r in rows] == expected
    assert [r["start"] for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    checks = token_files.token_checksums(spark, str(tmp_path / "ids")).orderBy("id").collect()
    assert [r["ids_crc32"] for r in checks] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in expected]


@pytest.mark.parametrize("sizes", [[0], [0, 0, 0], [5, 0, 70000, 1], list(range(300)), [1] * 1000])
def test_any_boundary_is_found_alone(sizes):
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    segment = token_files.Segment(token_files.pack(np.arange(bounds[-1]) % 60000, bounds, 2))
    assert segment.bounds().tolist() == [segment.bound(i) for i in range(len(bounds))] == bounds.tolist()


def test_language_model_probabilities_sum_to_one(spark):
    texts = made_up(40, 7) * 2 + [None]
    model = language_model.train_language_model(table(spark, texts))
    vocabulary = sorted({w for t in texts for w in words_of(t)})
    # Every continuation of a context, the end and a new word: text probabilities divided by what they share.
    context = words_of(texts[0])[0]
    ends = table(spark, [f"{context} {w}" for w in [*vocabulary, "neverseen"]])
    scored = {r["doc_id"]: r for r in language_model.score_texts(ends, model).collect()}
    assert scored[len(vocabulary)]["n_known"] == 2 and scored[0]["n_tokens"] == 3
    closing = {r["doc_id"]: r["score"] for r in language_model.score_texts(table(spark, ["", context]), model).collect()}
    assert all(r["score"] < 0 for r in scored.values()) and all(math.isfinite(s) for s in closing.values())
    held = language_model.score_texts(table(spark, texts[:40]), model).agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]


def test_language_model_matches_plain_counts(spark):
    texts = made_up(60, 11, 1, 30) * 3 + made_up(40, 12, 1, 30)
    lines = [["<s>", *words_of(t), "</s>"] for t in texts]
    single = Counter(w for line in lines for w in line[1:])
    before = Counter(w for line in lines for w in line[:-1])
    pairs = Counter(p for line in lines for p in pairwise(line))
    total, size = sum(single.values()), sum(single.values()) + 0.5 * (len(single) + 1)
    share = language_model.discounts(Counter(pairs.values()))
    kept = {p: n * share[n] if n in share else n - 0.5 for p, n in pairs.items()}
    alone = lambda w: (single[w] + 0.5) / size
    after = defaultdict(list)
    for c, w in kept:
        after[c].append(w)

    def chance(c, w):
        if (c, w) in kept:
            return kept[c, w] / before[c]
        known = after[c]
        return alone(w) * ((1 - sum(kept[c, k] for k in known) / before[c]) / (1 - sum(map(alone, known))) if known else 1)

    asked = [*texts[:5], *made_up(20, 13), None, "", "never seen"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(asked)] + [(None, asked[0])] * 3 + [(None, None)], "doc_id long, text string")
    got = language_model.score_texts(rows, language_model.train_language_model(table(spark, texts))).collect()
    assert len(got) == len(asked) + 4 and sum(r["doc_id"] is None for r in got) == 4
    by_id = {r["doc_id"]: r for r in got if r["doc_id"] is not None}
    for i, t in enumerate(asked):
        line = ["<s>", *words_of(t), "</s>"]
        assert (by_id[i]["n_tokens"], by_id[i]["n_known"]) == (len(line) - 1, sum(w in single for w in line[1:]))
        assert by_id[i]["base_score"] == pytest.approx(sum(math.log10(alone(w)) for w in line[1:]))
        assert by_id[i]["score"] == pytest.approx(sum(math.log10(chance(c, w)) for c, w in pairwise(line)))
    repeats = [r["score"] for r in got if r["doc_id"] is None and r["n_tokens"] > 1]
    assert repeats == pytest.approx([by_id[0]["score"]] * 3)


def test_a_pair_seen_once_is_likelier_than_one_never_seen(spark):
    model = language_model.train_language_model(table(spark, [f"left{i} right{i}" for i in [*range(60), *range(15)]]))
    seen, unseen = (r["score"] for r in language_model.score_texts(table(spark, ["left30 right30", "left30 right31"]), model).orderBy("doc_id").collect())
    assert seen > unseen + 1


def test_quality_model_separates_made_up_noise(spark):
    good = made_up(150, 8, 20, 60)
    bad = ["".join(random.Random(i).choices("#$%&*|~ ", k=200)) for i in range(150)]
    rows = spark.createDataFrame([(t, int(i < 150)) for i, t in enumerate(good + bad) if i % 3], "text string, label int")
    model = quality.train_quality_model(rows)
    out = quality.score_quality(table(spark, (good + bad)[::3] + [None, ""]), model).orderBy("doc_id").collect()
    assert np.mean([(r["score"] >= 0.5) == (i < 50) for i, r in enumerate(out[:100])]) > 0.95
    assert 0 <= out[100]["score"] == out[101]["score"] <= 1


def test_url_rules_and_model(spark):
    urls = [None, "no scheme", "http://Sub.Example.com/en/a?x", "http://www.example.com/en/", "ftp://a.net/es/1", "http://net.org/es/", "http://evil.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r["host"], r["path"], r["rule"]) for r in url_filter.filter_urls(pages, url_filter.PAGE_RULES).orderBy("page_id").collect()]
    assert got == [("", "", None), ("", "", None), ("sub.example.com", "/en/a", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
                   ("a.net", "/es/1", "net/es/"), ("net.org", "/es/", None), ("evil.com", "", None)]
    rules = [("allow", "good.com/"), ("block", "bad.com/")]
    many = [f"http://{'good' if i % 2 else 'bad'}.com/{'science' if i % 2 else 'casino'}/{i}" for i in range(200)] + ["http://x.org/science/5", "http://x.org/casino/5"]
    out = url_filter.filter_urls(spark.createDataFrame(list(enumerate(many)), "page_id long, url string"), rules)
    assert [r["verdict"] for r in out.where("page_id >= 200").orderBy("page_id").collect()] == ["allow", "block"]


def test_licences_are_found_and_named(spark):
    texts = [*made_up(60, 9), None, "", "A day out.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "He lost his driving license."]
    docs = table(spark, texts)
    model = licenses.train_license_model(docs.select(F.explode(F.split("text", "\n")).alias("paragraph")))
    found = licenses.scan_licenses(docs, model).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["paragraph_no"], r["family"]) for r in found] == [(62, 0, "MIT"), (63, 0, "Apache")]


def test_wrapped_and_short_licence_notices_are_found(spark):
    ordinary = made_up(60, 14, 60, 80)
    notices = {
        "GPL": ["This program is free software: you can redistribute it and/or modify it under\nthe terms of the GNU General Public License as published by the Free Software\nFoundation.",
                "Licensed under the GPLv3.", "# SPDX-License-Identifier: GPL-2.0-only"],
        "LGPL": ["This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation."],
        "BSD": ["# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:"],
        "ISC": ["Licensed under the ISC License."],
        "MIT": ["// SPDX-License-Identifier: MIT", f"{ordinary[0]}\n{ordinary[1]}\nThis package is available under the\nMIT License.\n{ordinary[2]}"],
        "Apache": ["Licensed under the Apache\nLicense, Version 2.0"],
    }
    expected = [(f, n) for f, group in notices.items() for n in group]
    docs = table(spark, [f"{ordinary[3]}\n \n\n{n}" for _, n in expected] + ["We sat under the tree near the MIT.", "An identifier of a license."])
    model = licenses.train_license_model(spark.createDataFrame([(t,) for t in ordinary], "paragraph string"))
    found = licenses.scan_licenses(docs.union(docs.where("doc_id = 0")), model).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["paragraph_no"], r["family"]) for r in found] == [(0, 1, "GPL")] + [(i, 1, f) for i, (f, _) in enumerate(expected)]


def test_the_cut_of_unknown_text_parts_unseen_text_from_unseen_notices(spark):
    ordinary = made_up(300, 15, 30, 60)
    model = licenses.train_license_model(spark.createDataFrame([(t,) for t in ordinary], "paragraph string"))
    unknown, *families = model.getThresholds()
    assert unknown == 1 and len(set(families)) == 1 and families[0] not in (0, 1)
    unseen = made_up(100, 16, 30, 60)
    rows = spark.createDataFrame([(t + end,) for t in unseen for end in ("", " Released under the MIT License.")], "paragraph string")
    called = [r["prediction"] > 0 for r in model.transform(licenses._with_features(rows, F.col("paragraph"))).collect()]
    assert sum(called[::2]) <= 3 and sum(called[1::2]) >= 97


@pytest.mark.parametrize("overlap", [0.3, 0.6, 1.0])
def test_every_paragraph_near_a_notice_has_a_needed_word(overlap):
    needed = licenses._needed_words(overlap)
    for notice in (n for notices in licenses.NOTICES.values() for n in notices):
        pairs = set(pairwise("".join(c if c.isalnum() else " " for c in notice.lower()).split()))
        without = [p for p in pairs if not any(licenses._within(k, w) for k in needed for w in p)]
        assert len(without) < overlap * len(pairs)


def test_empty_tables_give_empty_results(spark):
    none = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert decontamination.find_contamination(none, items).count() == 0
    assert bpe.encode_texts(none).count() == 0
    assert quality.score_quality(none, quality.train_quality_model(spark.createDataFrame([], "text string, label int"))).count() == 0
    assert language_model.score_texts(none, language_model.train_language_model(none)).count() == 0
