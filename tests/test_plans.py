"""Physical plans: no Python in cleaning or query plans, pushed filters, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from inspectra import jobs
from inspectra.plans import dashboard
from inspectra.tables import Tables

JVM_ONLY = [
    "normalize_nulls",
    "normalize_caps",
    "parse_dates",
    "validate_types",
    "remove_duplicates",
    "typed_feed",
    "build_restaurants",
    "build_inspections",
    "surrogate_keys",
    "summary_metrics",
    "grade_distribution",
    "score_by_borough",
    "score_trend",
    "score_by_cuisine",
    "top_violations",
    "latest_grade_map",
    "latest_grade_map_local",
    "new_visits",
    "new_citations",
    "integrity_report",
    "json_records_scan",
    "critical_visit_share",
    "score_quantiles_by_borough",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text, name


def test_date_range_reaches_the_scan(spark, sf0001):
    t = Tables(spark, sf0001)
    df = dashboard.score_trend(t.inspections, t.restaurants, start="2023-01-01", end="2023-12-31")
    scans = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line and "inspection_date" in line]
    assert scans and all("GreaterThanOrEqual(inspection_date" in s and "LessThanOrEqual(insp" in s for s in scans)


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.score_by_borough(spark, sf0001))
    for line in text.splitlines():
        if "FileScan parquet" in line and "ReadSchema" in line:
            schema = line.split("ReadSchema: ")[1]
            assert schema.count(":") <= 3, schema


@pytest.mark.parametrize(
    "name", ["build_restaurants", "build_inspections", "new_visits", "latest_grade_map", "score_by_borough", "top_violations"]
)
def test_first_row_picks_and_rollups_use_aggregates_not_windows(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "Window" not in text.replace("WindowGroupLimit", ""), name
    assert "partial_" in text, name


def plan_of(df) -> str:
    """The physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_finding_repeated_rows_shuffles_no_text(spark, sf0001):
    for df in (jobs.remove_duplicates(spark, sf0001), jobs.cleaning_audit(spark, sf0001)):
        shuffles = [line for line in plan_of(df).splitlines() if "Exchange hashpartitioning" in line]
        assert shuffles and not any("dba" in line for line in shuffles)


def test_citations_are_reduced_without_sorting_them(spark, sf0001):
    for df in (jobs.build_violations(spark, sf0001), jobs.new_violation_codes(spark, sf0001)):
        citations = plan_of(df).split("inspection_feed.parquet")[0]
        assert re.findall(r"(Hash|Sort)Aggregate", citations)[-1] == "Hash"
