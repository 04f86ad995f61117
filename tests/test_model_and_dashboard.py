"""Normalisation, ids, dashboard figures and sequences on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from inspectra.operators.sequence import consecutive_pairs
from inspectra.plans import dashboard, insights
from inspectra.schema import FEED_COLUMNS, INSPECTIONS_SCHEMA, RESTAURANTS_SCHEMA

D = dt.date


def feed(spark, rows):
    data = [tuple(r.get(c) for c in FEED_COLUMNS) + (r.get("_file", "a.csv"), r.get("_seq", i)) for i, r in enumerate(rows)]
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", _file string, _seq bigint"
    return spark.createDataFrame(data, schema)


def visits(spark, rows):
    """Stored visits from dicts with id, camis, inspection_date, inspection_type, score, grade."""
    data = [
        (r.get("id", i + 1), r.get("camis", "1"), r.get("inspection_date"), r.get("inspection_type"), None,
         r.get("score"), r.get("grade"), None, r.get("record_date"), None)
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, INSPECTIONS_SCHEMA)


def restaurants(spark, rows):
    data = []
    for r in rows:
        data.append(
            (r.get("camis", "1"), r.get("dba"), r.get("boro"), None, None, None, r.get("phone"), r.get("cuisine_description"),
             r.get("latitude"), r.get("longitude"), None, None, None, None, r.get("bbl"), r.get("nta"), None, None)
        )
    return spark.createDataFrame(data, RESTAURANTS_SCHEMA)


def test_summary_metrics_rates(spark):
    grades = ["A", " a", "", "B", None]
    v = visits(spark, [{"grade": g, "inspection_date": D(2024, 1, 1)} for g in grades])
    r = restaurants(spark, [{"camis": "1"}])
    assert dashboard.summary_metrics(r, v).first()["pct_grade_a"] == 66.7
    assert dashboard.summary_metrics(r, v, local=True).first()["pct_grade_a"] == 25.0


def test_score_average_rounds_exactly(spark):
    v = visits(spark, [{"score": s, "inspection_date": D(2024, 1, 1)} for s in (12, 12, 12, 13)])
    r = restaurants(spark, [{"camis": "1", "boro": " Queens "}])
    row = dashboard.score_by_borough(v, r).first()
    assert (row["boro"], row["avg_score"], row["inspections"]) == ("Queens", 12.3, 4)
    many = [{"score": 100 if i == 0 else 0, "inspection_date": D(2024, 1, 1)} for i in range(2001)]
    assert dashboard.score_by_borough(visits(spark, many), r).first()["avg_score"] == 0.0


def test_cuisine_minimum(spark):
    rows, rests = [], []
    for camis, cuisine, n in (("1", "Rare", 19), ("2", "Pizza", 20)):
        rests.append({"camis": camis, "cuisine_description": cuisine})
        rows += [{"camis": camis, "score": 10, "inspection_date": D(2024, 1, 1)} for _ in range(n)]
    out = dashboard.score_by_cuisine(visits(spark, rows), restaurants(spark, rests)).collect()
    assert [r["cuisine"] for r in out] == ["Pizza"]


def test_latest_grade_map_picks_before_filtering(spark):
    from decimal import Decimal

    loc = {"latitude": Decimal("40.7"), "longitude": Decimal("-73.9")}
    r = restaurants(spark, [{"camis": "1", **loc}, {"camis": "2", **loc}])
    v = visits(
        spark,
        [
            {"camis": "1", "grade": "A", "inspection_date": D(2023, 1, 1)},
            {"camis": "1", "grade": "C", "inspection_date": D(2024, 1, 1)},
            {"camis": "2", "grade": "A", "inspection_date": D(2023, 1, 1)},
            {"camis": "2", "grade": "B", "inspection_date": None},
        ],
    )
    default = {x["camis"]: x["grade"] for x in dashboard.latest_grade_map(v, r, grades=["A"]).collect()}
    assert default == {"2": "A"}
    local = {x["camis"]: x["grade"] for x in dashboard.latest_grade_map(v, r, local=True).collect()}
    assert local == {"1": "C", "2": "B"}
    dated = {x["camis"]: x["grade"] for x in dashboard.latest_grade_map(v, r, start="2023-01-01", end="2023-12-31").collect()}
    assert dated == {"1": "A", "2": "A"}


def brute_pairs(rows):
    """Consecutive pairs by sorting in Python: (key, prev id, next id)."""
    out = []
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    for k, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        out += [(k, a[2], b[2]) for a, b in zip(rs, rs[1:])]
    return sorted(out)


def test_consecutive_pairs_match_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 200)}"
        rows.append((key, rnd.randint(0, 50), i))
    df = spark.createDataFrame(rows, "k string, d int, id long")
    got = consecutive_pairs(df, "k", [F.col("d").asc(), F.col("id").asc()], ["id"], partitions=13)
    assert sorted(tuple(r) for r in got.select("k", "prev_id", "next_id").collect()) == brute_pairs(rows)


def test_grade_transitions_and_repeats(spark):
    v = visits(
        spark,
        [
            {"id": 1, "camis": "1", "grade": "A", "inspection_date": D(2024, 1, 1)},
            {"id": 2, "camis": "1", "grade": " b", "inspection_date": D(2024, 2, 1)},
            {"id": 3, "camis": "1", "grade": "?", "inspection_date": D(2024, 3, 1)},
            {"id": 4, "camis": "1", "grade": "B", "inspection_date": D(2024, 4, 1)},
            {"id": 5, "camis": "1", "grade": "A", "inspection_date": None},
        ],
    )
    t = {(r[0], r[1]): r[2] for r in insights.grade_transitions(v).collect()}
    assert t == {("A", "B"): 1, ("B", "B"): 1}
    iv = spark.createDataFrame(
        [(1, 1, "04L", None), (2, 2, "04L", None), (3, 3, "04L", None), (4, 4, "02B", None)],
        "id long, inspection_id long, violation_code string, created_at timestamp",
    )
    rep = [tuple(r) for r in insights.repeat_violations(v, iv).collect()]
    assert rep == [("1", "04L", 2)]


def test_monthly_restaurants_estimate_within_five_percent(spark, sf001):
    from inspectra import jobs
    from inspectra.functions.text import feed_day
    from inspectra.tables import read_table

    approx = {r["month"]: r["restaurants"] for r in jobs.monthly_restaurants_approx(spark, sf001).collect()}
    f = read_table(spark, sf001, "inspection_feed")
    exact = (
        f.filter(F.col("camis").isNotNull())
        .select("camis", F.trunc(feed_day("inspection_date"), "month").alias("m"))
        .filter(F.col("m").isNotNull())
        .groupBy("m")
        .agg(F.count_distinct("camis").alias("n"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        assert abs(approx[r["m"]] - r["n"]) <= 0.05 * r["n"]


def test_forecast_beats_repeating_the_grade_on_held_out_visits(spark, sf001):
    from inspectra.plans import forecast
    from inspectra.tables import Tables

    t = Tables(spark, sf001)
    row = forecast.holdout_accuracy(t.inspections, t.inspection_violations, t.violations, "2024-01-01").first()
    assert row["test_pairs"] > 100
    assert row["accuracy"] >= row["repeat_accuracy"]
    assert row["accuracy"] >= row["majority_accuracy"] - 0.05


def test_top_violations_and_labels(spark):
    day = dt.date(2024, 1, 1)
    stores = spark.createDataFrame([("A", "Queens")], "camis string, boro string")
    visits = spark.createDataFrame([(1, "A", day), (2, "A", day), (3, "A", None)], "id long, camis string, inspection_date date")
    codes = spark.createDataFrame(
        [("04L", " Mice " + "x" * 70, "Critical"), ("10F", " ", None)],
        "violation_code string, violation_description string, critical_flag string",
    )
    cited = spark.createDataFrame(
        [(1, 1, "04L"), (2, 2, "04L"), (3, 2, "10F"), (4, 2, None), (5, 3, "10F"), (6, 3, "10F")],
        "id long, inspection_id long, violation_code string",
    )
    top = dashboard.top_violations(cited, visits, stores, codes)
    assert [(r["violation_code"], r["citations"]) for r in top.collect()] == [("04L", 2), ("10F", 1)]
    labels = {r["violation_code"]: r["label"] for r in dashboard.violation_labels(top).collect()}
    assert labels == {"04L": "Mice " + "x" * 55 + "…", "10F": "10F…"}
    local = dashboard.top_violations(cited, visits, stores, codes, local=True).collect()
    assert {(r["violation_code"], r["citation_count"]) for r in local} == {("04L", 2), ("10F", 1), (None, 1)}
