"""Analytical queries beyond the dashboard: rollups, areas, distributions and sequences.

As in the dashboard, visits are aggregated per establishment before any
join with establishments, so a very busy establishment is reduced by the
map-side partial aggregate.  Quantiles are exact, read from per-group
histograms of small integer values (scores, day lags): a histogram has at
most one row per distinct value, so no group is ever sorted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.numeric import mean_1dp, percent_1dp
from inspectra.functions.text import blank_to, feed_day
from inspectra.operators.sequence import consecutive_pairs
from inspectra.schema import KNOWN_GRADES

CELL_DEGREES_INVERSE = 100  # map cells of 0.01 degrees
MIN_CELL_VISITS = 20
SCORE_BUCKET = 5
FIRST_LAG_YEAR = 2020
CRITICAL = "Critical"


def _score_sums(inspections: DataFrame, keys: Sequence[str | Column] = ("camis",)) -> DataFrame:
    v = inspections.filter(F.col("score").isNotNull())
    return v.groupBy(*keys).agg(F.sum(F.col("score").cast("long")).alias("_sum"), F.count(F.lit(1)).alias("_n"))


def restaurant_rollup(inspections: DataFrame) -> DataFrame:
    """Per establishment with visits: visits, scored visits, rounded average score, latest date."""
    g = inspections.groupBy("camis").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("score").alias("scored_visits"),
        F.sum(F.col("score").cast("long")).alias("_sum"),
        F.max("inspection_date").alias("last_inspection_date"),
    )
    return g.select(
        "camis",
        "visits",
        "scored_visits",
        mean_1dp(F.col("_sum"), F.col("scored_visits")).alias("avg_score"),
        "last_inspection_date",
    )


def restaurant_density(restaurants: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per neighbourhood code: establishments, scored visits and the exact mean score."""
    per = _score_sums(inspections)
    r = restaurants.filter(F.col("nta").isNotNull()).select("camis", "nta")
    g = r.join(per, "camis", "left").groupBy("nta").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("scored_visits"),
        F.sum("_sum").alias("_sum"),
    )
    return g.select(
        "nta",
        "restaurants",
        "scored_visits",
        F.when(F.col("scored_visits") > 0, F.col("_sum").cast("double") / F.col("scored_visits")).alias("avg_score"),
    )


def density_score_correlation(density: DataFrame) -> DataFrame:
    """Pearson correlation across areas between establishment count and mean score.

    NULL with fewer than two areas or when either variance is zero.
    """
    d = density.filter(F.col("avg_score").isNotNull())
    x, y = F.col("restaurants").cast("double"), F.col("avg_score")
    g = d.agg(
        F.count(F.lit(1)).alias("areas"),
        F.corr(x, y).alias("_r"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    ok = (F.col("areas") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select("areas", F.when(ok, F.col("_r")).alias("correlation"))


def score_histogram(inspections: DataFrame, width: int = SCORE_BUCKET) -> DataFrame:
    """Scored visits per bucket of ``width`` points; bucket_start = width * floor(score / width)."""
    b = (F.floor(F.col("score") / F.lit(width)) * width).cast("int").alias("bucket_start")
    return (
        inspections.filter(F.col("score").isNotNull())
        .groupBy(b)
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy("bucket_start")
    )


def geo_score_cells(
    restaurants: DataFrame, inspections: DataFrame, min_visits: int = MIN_CELL_VISITS
) -> DataFrame:
    """Map cells of 0.01 degrees with at least ``min_visits`` scored visits and their mean score."""
    k = F.lit(CELL_DEGREES_INVERSE)

    def cell(c: str) -> Column:
        return (F.floor(F.col(c) * k) / k).cast("decimal(10,2)")

    r = restaurants.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "camis", cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon")
    )
    g = _score_sums(inspections).join(r, "camis").groupBy("cell_lat", "cell_lon").agg(
        F.sum("_n").cast("long").alias("visits"), F.sum("_sum").alias("_sum")
    )
    return g.filter(F.col("visits") >= min_visits).select(
        "cell_lat", "cell_lon", "visits", (F.col("_sum").cast("double") / F.col("visits")).alias("avg_score")
    )


def filtered_score_trend(
    inspections: DataFrame,
    restaurants: DataFrame,
    types: Sequence[str] | None = None,
    cuisines: Sequence[str] | None = None,
) -> DataFrame:
    """Monthly rounded mean score for the listed (trimmed) inspection types and cuisines.

    An empty or missing list means no filter on that column.
    """
    v = inspections.filter(F.col("score").isNotNull() & F.col("inspection_date").isNotNull())
    if types:
        v = v.filter(F.trim("inspection_type").isin(list(types)))
    r = restaurants.select("camis", "cuisine_description")
    if cuisines:
        r = r.filter(F.trim("cuisine_description").isin(list(cuisines)))
    month = F.trunc("inspection_date", "month").alias("month")
    per = _score_sums(v, ["camis", month])
    g = per.join(r.select("camis"), "camis", "left_semi").groupBy("month").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n")
    )
    return g.select(
        "month", mean_1dp(F.col("_sum"), F.col("_n")).alias("avg_score"), F.col("_n").cast("long").alias("inspections")
    ).orderBy("month")


def last_updated(
    restaurants: DataFrame, violations: DataFrame, inspections: DataFrame, inspection_violations: DataFrame
) -> DataFrame:
    """The latest stored change time over the four tables (restaurants also by updated_at)."""
    r = restaurants.agg(F.greatest(F.max("created_at"), F.max("updated_at")).alias("a"))
    v = violations.agg(F.max("created_at").alias("b"))
    i = inspections.agg(F.max("created_at").alias("c"))
    c = inspection_violations.agg(F.max("created_at").alias("d"))
    return r.crossJoin(v).crossJoin(i).crossJoin(c).select(F.greatest("a", "b", "c", "d").alias("last_updated"))


# ---------------------------------------------------------------------------
# Visit sequences
# ---------------------------------------------------------------------------


def visit_order() -> list[Column]:
    """Order of a restaurant's visits: date, then type (NULLs last), then id."""
    return [F.col("inspection_date").asc(), F.col("inspection_type").asc_nulls_last(), F.col("id").asc()]


def grade_transitions(inspections: DataFrame) -> DataFrame:
    """Counts of (earlier grade, later grade) over consecutive dated visits with a known grade."""
    g = F.upper(F.trim("grade"))
    v = inspections.filter(F.col("inspection_date").isNotNull() & g.isin(list(KNOWN_GRADES))).withColumn(
        "grade", g
    )
    pairs = consecutive_pairs(v, "camis", visit_order(), ["grade"])
    return (
        pairs.groupBy(F.col("prev_grade").alias("from_grade"), F.col("next_grade").alias("to_grade"))
        .agg(F.count(F.lit(1)).alias("transitions"))
        .orderBy("from_grade", "to_grade")
    )


def repeat_violations(inspections: DataFrame, inspection_violations: DataFrame) -> DataFrame:
    """Per (restaurant, code): consecutive dated visits that both cite the code.

    Consecutive pairs come from the skew-proof pairing; citations then join
    by visit id, one citation list per visit, so no key is hot here.
    """
    v = inspections.filter(F.col("inspection_date").isNotNull())
    pairs = consecutive_pairs(v, "camis", visit_order(), ["id"])
    cites = inspection_violations.filter(F.col("violation_code").isNotNull()).select(
        "inspection_id", "violation_code"
    ).distinct()
    first = pairs.join(cites.withColumnRenamed("inspection_id", "prev_id"), "prev_id")
    both = first.join(
        cites.withColumnRenamed("inspection_id", "next_id"), ["next_id", "violation_code"], "left_semi"
    )
    return both.groupBy("camis", "violation_code").agg(F.count(F.lit(1)).alias("repeats"))


def violation_cooccurrence(inspection_violations: DataFrame) -> DataFrame:
    """Visits citing each unordered pair of different codes (code_a < code_b).

    Citations are first made distinct per (visit, code), so a visit's group
    is bounded by the size of the code list, not by the data; the pair
    self-join therefore emits at most that many pairs per visit.
    """
    c = (
        inspection_violations.filter(F.col("violation_code").isNotNull() & F.col("inspection_id").isNotNull())
        .select("inspection_id", "violation_code")
        .distinct()
    )
    a = c.select("inspection_id", F.col("violation_code").alias("code_a"))
    b = c.select("inspection_id", F.col("violation_code").alias("code_b"))
    pairs = a.join(b, "inspection_id").filter(F.col("code_a") < F.col("code_b"))
    return pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("visits"))


def critical_visit_share(
    inspections: DataFrame, restaurants: DataFrame, inspection_violations: DataFrame, violations: DataFrame
) -> DataFrame:
    """Per (month, trimmed borough): dated visits and visits with at least one critical citation."""
    critical_codes = violations.filter(F.trim("critical_flag") == CRITICAL).select("violation_code")
    critical_ids = (
        inspection_violations.filter(F.col("violation_code").isNotNull())
        .select("inspection_id", "violation_code")
        .join(critical_codes, "violation_code", "left_semi")
        .select(F.col("inspection_id").alias("id"))
        .distinct()
        .withColumn("_critical", F.lit(True))
    )
    v = inspections.filter(F.col("inspection_date").isNotNull()).select(
        "id", "camis", F.trunc("inspection_date", "month").alias("month")
    )
    flagged = v.join(critical_ids, "id", "left")
    per = flagged.groupBy("camis", "month").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_critical").isNotNull()).alias("_c")
    )
    r = restaurants.select("camis", blank_to("boro", "Unknown").alias("boro"))
    g = per.join(r, "camis").groupBy("month", "boro").agg(
        F.sum("_n").cast("long").alias("visits"), F.sum("_c").cast("long").alias("critical_visits")
    )
    return g.orderBy("month", "boro")


# ---------------------------------------------------------------------------
# Distributions
# ---------------------------------------------------------------------------


def histogram_quantiles(
    hist: DataFrame, group: str, value: str, count: str, quantiles: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank quantiles from a histogram ``(group, value, count)``.

    For a fraction q of n values the quantile is the smallest value whose
    cumulative count reaches ceil(q * n).  The window sorts one group's
    distinct values only.
    """
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(group)
    h = hist.select(
        group,
        value,
        F.sum(count).over(w).alias("_cum"),
        F.sum(count).over(total).alias("_n"),
    )
    aggs = [F.first("_n").alias("_n")]
    for name, q in quantiles.items():
        need = F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1))
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).alias(name))
    return h.groupBy(group).agg(*aggs)


def score_quantiles_by_borough(inspections: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Scored visits and exact score quartiles per trimmed borough (Unknown for blanks)."""
    per = inspections.filter(F.col("score").isNotNull()).groupBy("camis", "score").agg(F.count(F.lit(1)).alias("_c"))
    r = restaurants.select("camis", blank_to("boro", "Unknown").alias("boro"))
    hist = per.join(r, "camis").groupBy("boro", "score").agg(F.sum("_c").alias("_c"))
    q = histogram_quantiles(hist, "boro", "score", "_c", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return q.select(
        "boro",
        F.col("_n").cast("long").alias("visits"),
        F.col("q25").cast("int").alias("q25"),
        F.col("q50").cast("int").alias("q50"),
        F.col("q75").cast("int").alias("q75"),
    )


def publication_lag_quantiles(feed: DataFrame, first_year: int = FIRST_LAG_YEAR) -> DataFrame:
    """Per visit year: feed rows with both dates readable and their exact lag quantiles in days."""
    d, r = feed_day("inspection_date"), feed_day("record_date")
    rows = feed.select(d.alias("_d"), r.alias("_r")).filter(F.col("_d").isNotNull() & F.col("_r").isNotNull())
    rows = rows.select(F.year("_d").alias("year"), F.datediff("_r", "_d").alias("lag")).filter(
        F.col("year") >= first_year
    )
    hist = rows.groupBy("year", "lag").agg(F.count(F.lit(1)).alias("_c"))
    q = histogram_quantiles(hist, "year", "lag", "_c", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select(
        F.col("year").cast("int").alias("year"),
        F.col("_n").cast("long").alias("rows"),
        F.col("p50").cast("int").alias("p50"),
        F.col("p90").cast("int").alias("p90"),
        F.col("p99").cast("int").alias("p99"),
    ).orderBy("year")


def monthly_restaurants_approx(feed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per month of readable visit date: an HyperLogLog estimate of distinct establishments."""
    m = F.trunc(feed_day("inspection_date"), "month").alias("month")
    rows = feed.filter(F.col("camis").isNotNull()).select("camis", m).filter(F.col("month").isNotNull())
    return (
        rows.groupBy("month")
        .agg(F.approx_count_distinct("camis", rsd=relative_error).cast("long").alias("restaurants"))
        .orderBy("month")
    )


def inspection_type_mix(inspections: DataFrame) -> DataFrame:
    """Per month and trimmed inspection type (Unknown when blank): visits and rounded mean score."""
    v = inspections.filter(F.col("inspection_date").isNotNull())
    g = v.groupBy(
        F.trunc("inspection_date", "month").alias("month"), blank_to("inspection_type", "Unknown").alias("inspection_type")
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("score").alias("scored_visits"),
        F.sum(F.col("score").cast("long")).alias("_sum"),
    )
    return g.select(
        "month", "inspection_type", "visits", "scored_visits", mean_1dp(F.col("_sum"), F.col("scored_visits")).alias("avg_score")
    ).orderBy("month", "inspection_type")


def yearly_grade_a_share(inspections: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Per visit year and trimmed borough: visits with a known grade, A grades and their percentage."""
    g = F.upper(F.trim("grade"))
    v = inspections.filter(F.col("inspection_date").isNotNull() & g.isin(list(KNOWN_GRADES)))
    per = v.groupBy("camis", F.year("inspection_date").alias("year")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(g == "A").alias("_a")
    )
    r = restaurants.select("camis", blank_to("boro", "Unknown").alias("boro"))
    out = per.join(r, "camis").groupBy("year", "boro").agg(
        F.sum("_n").cast("long").alias("graded_visits"), F.sum("_a").cast("long").alias("grade_a_visits")
    )
    return out.select(
        "year", "boro", "graded_visits", "grade_a_visits",
        percent_1dp(F.col("grade_a_visits"), F.col("graded_visits")).alias("pct_grade_a"),
    ).orderBy("year", "boro")
