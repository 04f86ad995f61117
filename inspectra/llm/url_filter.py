"""URL filter: host and path rules, and a character language model for URLs that no rule covers.

Two variable-order Markov models, one of accepted and one of rejected URLs,
give the probability of each character after the two before it.  URLs are
reduced to 32 symbols, so both models together are one table of at most 32 ** 3 log ratios, at any
input size.  A URL's score is its mean log ratio; the threshold is the one that
best separates rule-judged URLs kept out of training.
"""

from __future__ import annotations

import string
from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Symbols of a reduced URL: edge, letters, any digit, three signs, anything else.
SYMBOLS = "^" + string.ascii_lowercase + "0./-~"
#: Rules of the stored pages: (verdict, host and path).
PAGE_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def _codes(text: Column) -> Column:
    """Symbol numbers of a URL between two edges at the front and one at the end."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + "123456789", string.ascii_lowercase + "0" * 9)
    reduced = F.concat(F.lit("^^"), F.regexp_replace(lower, r"[^a-z0./\-]", "~"), F.lit("^"))
    return F.transform(F.split(reduced, ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)


def _grams(codes: Column) -> Column:
    """Number of each run of three symbols."""

    def runs(own):
        at = lambda i: F.element_at(own, i.cast("int"))
        return F.transform(F.sequence(F.lit(1), F.size(own) - 2), lambda i: at(i) * 1024 + at(i + 1) * 32 + at(i + 2))

    # As an argument the codes are worked out once, not at every position.
    return F.element_at(F.transform(F.array(codes), runs), 1)


def log_ratios(counts: dict[str, Counter]) -> list[float]:
    """For each run of three symbols, how much likelier its last one is among accepted URLs.

    A context's own counts are mixed with those of the next shorter context, in
    proportion to how often it was followed by something new.
    """
    tables = {}
    for label in ("allow", "block"):
        levels = [Counter(), Counter(), Counter()]
        for gram, n in counts.get(label, {}).items():
            levels[2][gram] += n
            levels[1][gram % 1024] += n
            levels[0][gram % 32] += n
        lower = [1 / 32]
        for level in levels:
            total, kinds = Counter(), Counter()
            for gram, n in level.items():
                total[gram // 32] += n
                kinds[gram // 32] += 1
            size = 32 if len(lower) == 1 else 32 * len(lower)
            lower = [
                (level[g] + kinds[g // 32] * lower[g % len(lower)]) / (total[g // 32] + kinds[g // 32]) if total[g // 32] else lower[g % len(lower)]
                for g in range(size)
            ]
        tables[label] = lower
    return [log(a / b) for a, b in zip(tables["allow"], tables["block"], strict=True)]


def _score(grams: Column, ratios: list[float]) -> Column:
    # One folded literal: an array of 32,768 separate ones would not compile.
    table = F.split(F.lit(",".join(f"{x:.5g}" for x in ratios)), ",").cast("array<double>")
    total = F.aggregate(grams, F.lit(0.0), lambda s, g: s + F.element_at(table, g + 1))
    return total / F.size(grams)


def best_threshold(rows: list[tuple[float, str, int]]) -> float:
    """Score from which URLs are accepted with the best mean accuracy over both classes; 0 unless both occur.

    It lies halfway between the lowest accepted score and the next one below.
    """
    total = Counter()
    for _, label, n in rows:
        total[label] += n
    if len(total) < 2:
        return 0.0
    best, threshold, passed, below = -1.0, 0.0, Counter(total), None
    for score in sorted({r[0] for r in rows}):
        value = passed["allow"] / total["allow"] + 1 - passed["block"] / total["block"]
        if value > best:
            best, threshold = value, score if below is None else (score + below) / 2
        below = score
        for _, label, n in (r for r in rows if r[0] == score):
            passed[label] -= n
    return threshold


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``url_score`` to each row.

    A rule such as ``("block", "example.com/en/")`` covers its host and all subdomains where the path starts with its
    path; of several the longest decides, and a block goes before an allow of
    the same length.  Other URLs are judged by a model of the URLs that rules
    decided.  NULL and malformed URLs have an empty host and path and are judged by the model; without training URLs of
    both kinds it allows.  Columns with these names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path})
    rule, given = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda r: (len(r[1]), r[0] == "block")):
        name, _, rest = text.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(f"/{rest}"))
        rule, given = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(verdict)).otherwise(given)
    judged = judged.withColumns({"rule": rule, "verdict": given})

    address = F.regexp_replace(F.col(url_col), r"(?s)\A.*?://", "")
    known = judged.where("verdict is not null").select("verdict", F.crc32(F.col(url_col).cast("binary")).alias("draw"), _grams(_codes(address)).alias("grams"))
    counts: dict[str, Counter] = {}
    for r in known.where("draw % 5 > 0").select("verdict", F.explode("grams").alias("gram")).groupBy("verdict", "gram").count().collect():
        counts.setdefault(r["verdict"], Counter())[r["gram"]] = r["count"]
    ratios = log_ratios(counts) if len(counts) == 2 else [0.0] * 32**3
    # Scores lie between the smallest and largest ratio, so rounding bounds the number of rows.
    held_out = known.where("draw % 5 = 0").groupBy(F.round(_score(F.col("grams"), ratios), 2).alias("score"), "verdict").count().collect()
    threshold = best_threshold([tuple(r) for r in held_out])
    score = _score(_grams(_codes(address)), ratios)
    return judged.withColumn("url_score", score).withColumn(
        "verdict", F.coalesce("verdict", F.when(F.col("url_score") >= threshold, "allow").otherwise("block")))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which stored pages may be used, by the rules for their hosts or by the model."""
    pages = spark.read.parquet(f"{base.rstrip('/')}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "url_score")
