"""Cleaning steps on small hand-built rows, including odd values, and against plain Python rules."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inspectra.functions.text import WS_CHARS
from inspectra.operators import cleaning
from inspectra.schema import FEED_COLUMNS

WS = WS_CHARS


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def col_values(df, name="v"):
    return [r[name] for r in df.collect()]


def feed_rows(spark, rows):
    """Feed rows from dicts; missing columns are NULL, lineage filled in order."""
    data = []
    for i, r in enumerate(rows):
        data.append(tuple(r.get(c) for c in FEED_COLUMNS) + (r.get("_file", "a.csv"), r.get("_seq", i)))
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", _file string, _seq bigint"
    return spark.createDataFrame(data, schema)


def test_enforce_column_layout(spark):
    df = spark.createDataFrame([("1", "x", "y")], "camis string, ` dba` string, extra string")
    out = cleaning.enforce_column_layout(df)
    assert out.columns == list(FEED_COLUMNS)
    row = out.first()
    assert row["camis"] == "1" and row["dba"] is None and row["grade"] is None


def test_normalize_nulls_tokens_and_survivors(spark):
    df = one_col(spark, [" N/A ", "Unknown", "--", "   ", "Not Applicable", "---", "0", None, " nan\t"])
    out = col_values(cleaning.normalize_nulls(df, columns=["v"]))
    assert out == [None, None, None, None, "Not Applicable", "---", "0", None, None]


def test_strip_and_collapse_white_space(spark):
    raw = "\ta  b\n"
    df = one_col(spark, [raw, "　", None])
    assert col_values(cleaning.strip_whitespace(df, columns=["v"])) == ["a  b", "", None]
    assert col_values(cleaning.normalize_whitespace(df, columns=["v"])) == ["a b", "", None]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("SPENCER'S", "Spencer's"),
        ("O'BRIEN", "O'Brien"),
        ("DON'T", "Don'T"),
        ("JOE'S, INC", "Joe'S, Inc"),
        ("5TH AVE", "5th Ave"),
        ("RE-INSPECTION", "Re-inspection"),
        ("(OPEN)", "(open)"),
        ("  CAFÉ  COFFEE ", "Café Coffee"),
    ],
)
def test_normalize_caps_examples(spark, raw, expected):
    df = one_col(spark, [raw], "dba")
    assert col_values(cleaning.normalize_caps(df, columns=["dba"]), "dba") == [expected]


def test_normalize_boro(spark):
    df = one_col(spark, ["0", "00", " 0", None, "Queens"], "boro")
    assert col_values(cleaning.normalize_boro(df), "boro") == [None, "00", " 0", None, "Queens"]


def test_normalize_coords(spark):
    df = spark.createDataFrame(
        [("0", "-73.9", "loc"), ("abc", "-73.9", "loc"), ("40.7", "0.0", "loc"), (None, "1e1", "loc"), ("nan", "inf", "l")],
        "latitude string, longitude string, location string",
    )
    out = [tuple(r) for r in cleaning.normalize_coords(df).collect()]
    assert out == [(None, -73.9, None), (None, -73.9, "loc"), (40.7, None, None), (None, 10.0, "loc"), (None, None, "l")]


def test_parse_dates(spark):
    df = one_col(spark, ["03/05/2024", "junk", "2024-04-04T06:00:00.000", "2023-02-31", "31.02.2023", None], "inspection_date")
    out = col_values(cleaning.parse_dates(df, columns=["inspection_date"]), "inspection_date")
    assert out == ["2024-03-05 00:00:00", "junk", "2024-04-04 06:00:00", "2023-02-31", "31.02.2023", None]


def test_dates_parse_infer_validate_chain(spark):
    d = "2024-03-05T00:00:00.000"
    rows = [
        {"inspection_date": None, "grade_date": d},
        {"inspection_date": d, "grade_date": None},
        {"inspection_date": "junk", "grade_date": d},
        {"inspection_date": "junk", "grade_date": None},
    ]
    df = feed_rows(spark, rows)
    out = df.transform(cleaning.parse_dates).transform(cleaning.infer_dates).transform(cleaning.validate_types)
    got = [(r["inspection_date"], r["grade_date"]) for r in out.orderBy("_seq").collect()]
    day = "2024-03-05 00:00:00"
    assert got == [(day, day), (day, day), (None, day), (None, None)]


def test_infer_grades(spark):
    scores = ["-1", "0", "13", "13.5", "14", "27", "28", "abc", None, " 5 "]
    df = spark.createDataFrame([(None, s) for s in scores] + [("Z", "5")], "grade string, score string")
    out = col_values(cleaning.infer_grades(df), "grade")
    assert out == [None, "A", "A", None, "B", "B", "C", None, None, "A", "Z"]


def test_clean_phone(spark):
    # Made-up numbers in the fictional 555 range.
    df = one_col(spark, ["(212) 555-0100", "+1 212 555 0100", "__________", "2125550100.0", "555-0199", None, "0125550100"], "phone")
    assert col_values(cleaning.clean_phone(df), "phone") == ["2125550100", None, None, None, None, None, "0125550100"]


def test_validate_types(spark):
    rows = [
        {"zipcode": "10001-1234"},
        {"score": "abc"},
        {"grade": "AA"},
        {"score": "12.5"},
        {"grade": "A", "latitude": " 40.1 "},
        {"bbl": "0x1p3"},
    ]
    out = cleaning.validate_types(feed_rows(spark, rows)).select("_seq").orderBy("_seq")
    assert [r[0] for r in out.collect()] == [3, 4]


def test_validate_types_needs_27_columns(spark):
    df = feed_rows(spark, [{}]).drop("nta")
    with pytest.raises(ValueError):
        cleaning.validate_types(df)


def test_drop_nulls_after_token_nulling(spark):
    rows = [{"camis": "1", "dba": "Unknown"}, {"camis": None, "dba": "x"}, {"camis": "2", "dba": "Pizza"}]
    out = feed_rows(spark, rows).transform(cleaning.normalize_nulls).transform(cleaning.drop_nulls)
    assert [r["_seq"] for r in out.collect()] == [2]


def test_remove_duplicates_within_files_only(spark):
    rows = [
        {"camis": "1", "_file": "a.csv", "_seq": 5},
        {"camis": "1", "_file": "a.csv", "_seq": 2},
        {"camis": "1", "_file": "b.csv", "_seq": 9},
        {"camis": None, "_file": "a.csv", "_seq": 7},
        {"camis": None, "_file": "a.csv", "_seq": 8},
    ]
    out = cleaning.remove_duplicates(feed_rows(spark, rows))
    assert sorted(r["_seq"] for r in out.collect()) == [2, 7, 9]


def test_places_of_first_rows_keep_null_blank_and_neighbouring_columns_apart(spark):
    rows = [
        {"camis": "1", "dba": "23", "_seq": 1},
        {"camis": "12", "dba": "3", "_seq": 2},
        {"camis": "12", "dba": "3", "_seq": 3},
        {"camis": "", "dba": None, "_seq": 4},
        {"camis": None, "dba": "", "_seq": 5},
    ]
    out = cleaning.remove_duplicates(feed_rows(spark, rows), places_only=True)
    assert sorted(r["_seq"] for r in out.collect()) == [1, 2, 4, 5]


def test_remove_duplicates_with_subset_keeps_first_row_whole(spark):
    rows = [
        {"camis": "1", "dba": "late", "_seq": 3},
        {"camis": "1", "dba": None, "_seq": 1},
    ]
    out = cleaning.remove_duplicates(feed_rows(spark, rows), subset=["camis"]).collect()
    assert len(out) == 1 and out[0]["_seq"] == 1 and out[0]["dba"] is None


def test_pipeline_result_does_not_depend_on_partitioning(spark, sf0001):
    from inspectra.tables import read_table

    feed = read_table(spark, sf0001, "inspection_feed")
    a = cleaning.clean_pipeline(feed)
    b = cleaning.clean_pipeline(feed.repartition(7, "camis"))
    cols = a.columns
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert b.select(cols).exceptAll(a.select(cols)).count() == 0


# Plain-Python statements of the same rules, for property tests.


def py_strip(s):
    return s.strip(WS)


def py_collapse(s):
    return " ".join(s.split())


def py_caps(s):
    words = []
    for w in s.split():
        pieces = [p[:1].upper() + p[1:] for p in w.lower().split("'")]
        w2 = "'".join(pieces)
        words.append(w2[:-2] + "'s" if w2.endswith("'S") else w2)
    return " ".join(words)


def py_phone(s):
    d = re.sub(r"[^0-9]", "", s)
    return d if len(d) == 10 else None


text = st.text(alphabet=st.sampled_from(list("aZ'-( )é0912\t 　_+") + ["ß"]), max_size=12)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(text, min_size=1, max_size=20))
def test_string_rules_match_python(spark, values):
    values = [v for v in values if "ß" not in v]
    if not values:
        return
    df = one_col(spark, values)
    stripped = col_values(cleaning.strip_whitespace(df, columns=["v"]))
    collapsed = col_values(cleaning.normalize_whitespace(df, columns=["v"]))
    capped = col_values(cleaning.normalize_caps(df, columns=["v"]))
    phones = col_values(cleaning.clean_phone(df.withColumnRenamed("v", "phone")), "phone")
    assert stripped == [py_strip(v) for v in values]
    assert collapsed == [py_collapse(v) for v in values]
    assert capped == [py_caps(v) for v in values]
    assert phones == [py_phone(v) for v in values]


def test_normalize_whitespace_is_idempotent(spark, sf001):
    from inspectra.tables import read_table

    feed = read_table(spark, sf001, "inspection_feed")
    once = cleaning.normalize_whitespace(feed)
    twice = cleaning.normalize_whitespace(once)
    assert once.exceptAll(twice).count() == 0
    bad = once.filter(F.exists(F.array(*FEED_COLUMNS), lambda c: c.startswith(" ") | c.endswith(" ") | c.contains("  ")))
    assert bad.count() == 0


def test_fused_pipeline_equals_the_steps_one_by_one(spark, odd_dir):
    from inspectra.tables import read_table

    feed = read_table(spark, odd_dir, "inspection_feed")
    fused = cleaning.clean_pipeline(feed)
    stepwise = feed
    for step in cleaning.CLEANING_STEPS:
        stepwise = step(stepwise)
    assert fused.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(fused).count() == 0
