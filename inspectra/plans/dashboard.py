"""Dashboard queries over the relational store.

Each query is a function of the store tables returning a lazy DataFrame.
``start`` and ``end`` bound ``inspection_date`` inclusively; an empty or
missing ``boroughs`` / ``grades`` list means no filter (unlike ``isin([])``,
which matches nothing).  Averages are per visit.

Two families exist.  The default one trims (ASCII spaces) and upper-cases
stored text before grouping; the ``*_local`` one uses stored text exactly.

Plans aggregate visits per establishment *before* joining establishments
(eager aggregation).  The join then sees one row per establishment instead
of one per visit, and an establishment that holds a large share of all
visits is reduced by the map-side partial aggregate instead of skewing a
join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.numeric import mean_1dp, percent_1dp
from inspectra.functions.text import blank_to, is_blank
from inspectra.schema import KNOWN_GRADES, MAP_GRADES, MAP_LAT_RANGE, MAP_LON_RANGE

# Result caps of the dashboard: most cited codes, worst cuisines, map points.
TOP_VIOLATIONS = 10
TOP_CUISINES = 25
MIN_CUISINE_VISITS = 20
MAP_POINTS = 8000
LABEL_CHARS = 60
ELLIPSIS = "…"


def _dated(inspections: DataFrame, start=None, end=None) -> DataFrame:
    """Visits with a date inside the optional inclusive range."""
    cond = F.col("inspection_date").isNotNull()
    if start is not None:
        cond = cond & (F.col("inspection_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("inspection_date") <= F.lit(end).cast("date"))
    return inspections.filter(cond)


def _restaurants_in(restaurants: DataFrame, boroughs: Sequence[str] | None, exact: bool = False) -> DataFrame:
    """Establishments, optionally only those whose (trimmed unless ``exact``) borough is listed."""
    r = restaurants
    if boroughs:
        b = F.col("boro") if exact else F.trim("boro")
        r = r.filter(b.isin(list(boroughs)))
    return r


def _norm_grade(c: str = "grade") -> Column:
    return F.upper(F.trim(F.col(c)))


# ---------------------------------------------------------------------------
# Headline figures
# ---------------------------------------------------------------------------


def summary_metrics(restaurants: DataFrame, inspections: DataFrame, local: bool = False) -> DataFrame:
    """One row: restaurants, visits, first and last visit date, percent of graded visits graded A.

    The default rate compares trimmed upper-cased grades with ``A`` over
    non-blank grades; ``local`` compares exactly over all non-NULL grades.
    """
    r = restaurants.agg(F.count_distinct("camis").alias("total_restaurants"))
    g = F.col("grade")
    if local:
        a, graded = F.count_if(g == "A"), F.count(g)
    else:
        a, graded = F.count_if(_norm_grade() == "A"), F.count_if(~is_blank(g))
    i = inspections.agg(
        F.count(F.lit(1)).alias("total_inspections"),
        F.min("inspection_date").alias("earliest_date"),
        F.max("inspection_date").alias("latest_date"),
        a.alias("_a"),
        graded.alias("_graded"),
    )
    return r.crossJoin(i).select(
        "total_restaurants",
        "total_inspections",
        "earliest_date",
        "latest_date",
        percent_1dp(F.col("_a"), F.col("_graded")).alias("pct_grade_a"),
    )


def borough_list(restaurants: DataFrame, local: bool = False) -> DataFrame:
    """Sorted distinct boroughs: trimmed without blanks, or (``local``) as stored."""
    if local:
        b = restaurants.select("boro").filter(F.col("boro").isNotNull())
    else:
        b = restaurants.select(F.trim("boro").alias("boro")).filter(~is_blank("boro"))
    return b.distinct().orderBy("boro")


# ---------------------------------------------------------------------------
# Grades
# ---------------------------------------------------------------------------


def grade_distribution(
    inspections: DataFrame,
    restaurants: DataFrame,
    boroughs: Sequence[str] | None = None,
    start=None,
    end=None,
    local: bool = False,
) -> DataFrame:
    """Visits per grade among dated visits of known establishments, most common first.

    Default: trimmed upper-cased grade among the six known letters.
    ``local``: any stored grade other than NULL or the empty string.
    """
    v = _dated(inspections, start, end)
    if local:
        v = v.filter(F.col("grade").isNotNull() & (F.col("grade") != "")).select("camis", "grade")
        r = _restaurants_in(restaurants, boroughs, exact=True)
    else:
        v = v.select("camis", _norm_grade().alias("grade")).filter(F.col("grade").isin(list(KNOWN_GRADES)))
        r = _restaurants_in(restaurants, boroughs)
    per = v.groupBy("camis", "grade").agg(F.count(F.lit(1)).alias("_n"))
    joined = per.join(r.select("camis"), "camis", "left_semi")
    out = joined.groupBy("grade").agg(F.sum("_n").cast("long").alias("count"))
    return out.orderBy(F.col("count").desc(), F.col("grade").asc())


def grade_share(inspections: DataFrame, restaurants: DataFrame, **kwargs) -> DataFrame:
    """Each known grade's count and its percentage of all counted visits (unrounded)."""
    dist = grade_distribution(inspections, restaurants, **kwargs)
    total = F.sum("count").over(Window.partitionBy())
    return dist.select("grade", "count", (F.col("count") * 100.0 / total).alias("share")).orderBy(
        F.col("count").desc(), "grade"
    )


# ---------------------------------------------------------------------------
# Scores
# ---------------------------------------------------------------------------


def _scored_per_establishment(inspections: DataFrame, start=None, end=None, extra: Sequence[Column] = ()) -> DataFrame:
    """Sum and count of scores per establishment (and extra keys): the eager pre-aggregate."""
    v = _dated(inspections, start, end).filter(F.col("score").isNotNull())
    return v.groupBy("camis", *extra).agg(
        F.sum(F.col("score").cast("long")).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )


def score_by_borough(
    inspections: DataFrame, restaurants: DataFrame, start=None, end=None, local: bool = False
) -> DataFrame:
    """Average score (one decimal, halves away from zero) and scored visits per borough.

    Default groups by trimmed borough without blanks; ``local`` by the
    stored value without NULL or empty ones, counting ``total_inspections``.
    """
    per = _scored_per_establishment(inspections, start, end)
    if local:
        r = restaurants.select("camis", "boro").filter(F.col("boro").isNotNull() & (F.col("boro") != ""))
        count_name = "total_inspections"
    else:
        r = restaurants.select("camis", F.trim("boro").alias("boro")).filter(~is_blank("boro"))
        count_name = "inspections"
    g = per.join(r, "camis").groupBy("boro").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return g.select(
        "boro", mean_1dp(F.col("_sum"), F.col("_n")).alias("avg_score"), F.col("_n").cast("long").alias(count_name)
    ).orderBy("avg_score", "boro")


def score_trend(
    inspections: DataFrame,
    restaurants: DataFrame,
    boroughs: Sequence[str] | None = None,
    start=None,
    end=None,
    local: bool = False,
) -> DataFrame:
    """Average score and scored visits per calendar month; months without visits are absent.

    The borough filter compares trimmed values, or exact ones with ``local``.
    """
    month = F.trunc("inspection_date", "month").alias("month")
    per = _scored_per_establishment(inspections, start, end, extra=[month])
    r = _restaurants_in(restaurants, boroughs, exact=local).select("camis")
    g = per.join(r, "camis", "left_semi").groupBy("month").agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return g.select(
        "month", mean_1dp(F.col("_sum"), F.col("_n")).alias("avg_score"), F.col("_n").cast("long").alias("inspections")
    ).orderBy("month")


def score_by_cuisine(
    inspections: DataFrame,
    restaurants: DataFrame,
    start=None,
    end=None,
    min_inspections: int = MIN_CUISINE_VISITS,
    limit: int = TOP_CUISINES,
    local: bool = False,
) -> DataFrame:
    """Cuisines with at least ``min_inspections`` scored visits, worst rounded average first.

    Default: trimmed cuisine, blanks left out; ``local``: stored value,
    only NULL left out, columns ``cuisine_description`` and
    ``total_inspections``.  Ties go by cuisine ascending.
    """
    per = _scored_per_establishment(inspections, start, end)
    if local:
        name, count_name = "cuisine_description", "total_inspections"
        r = restaurants.select("camis", "cuisine_description").filter(F.col("cuisine_description").isNotNull())
    else:
        name, count_name = "cuisine", "inspections"
        r = restaurants.select("camis", F.trim("cuisine_description").alias(name)).filter(~is_blank(name))
    g = per.join(r, "camis").groupBy(name).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    g = g.filter(F.col("_n") >= min_inspections)
    out = g.select(
        name, mean_1dp(F.col("_sum"), F.col("_n")).alias("avg_score"), F.col("_n").cast("long").alias(count_name)
    )
    return out.orderBy(F.col("avg_score").desc(), F.col(name).asc()).limit(limit)


# ---------------------------------------------------------------------------
# Violations
# ---------------------------------------------------------------------------


def _citation_counts(
    inspection_violations: DataFrame,
    inspections: DataFrame,
    restaurants: DataFrame,
    boroughs: Sequence[str] | None,
    start,
    end,
    local: bool,
) -> DataFrame:
    """Citations per code of dated visits of (listed) establishments.

    Citations meet their visit on the visit id (unique, so no hot key), are
    counted per (establishment, code) with a map-side partial aggregate, and
    only then tested against the establishments: a busy establishment
    reaches that semi join as one row per code.
    """
    r = _restaurants_in(restaurants, boroughs, exact=local).select("camis")
    visits = _dated(inspections, start, end).select(F.col("id").alias("inspection_id"), "camis")
    cites = inspection_violations.select("inspection_id", "violation_code")
    if not local:
        cites = cites.filter(F.col("violation_code").isNotNull())
    per = cites.join(visits, "inspection_id").groupBy("camis", "violation_code").agg(F.count(F.lit(1)).alias("_n"))
    kept = per.join(r, "camis", "left_semi")
    return kept.groupBy("violation_code").agg(F.sum("_n").cast("long").alias("citations"))


def top_violations(
    inspection_violations: DataFrame,
    inspections: DataFrame,
    restaurants: DataFrame,
    violations: DataFrame,
    boroughs: Sequence[str] | None = None,
    start=None,
    end=None,
    limit: int = TOP_VIOLATIONS,
    local: bool = False,
) -> DataFrame:
    """The most cited codes with description, critical flag and number of citations.

    Default: NULL codes skipped; trimmed description, else the code; trimmed
    flag, else ``Unknown``.  ``local``: NULL codes form a group (ranked
    last on ties); only a NULL description falls back to the code; the flag
    is as stored; the count is ``citation_count``.  Ties by code ascending.
    The ranking runs on the per-code counts, so only ``limit`` rows meet the
    code table.
    """
    counts = _citation_counts(inspection_violations, inspections, restaurants, boroughs, start, end, local)
    top = counts.orderBy(F.col("citations").desc(), F.col("violation_code").asc_nulls_last()).limit(limit)
    v = violations.select(
        F.col("violation_code").alias("_code"), "violation_description", F.col("critical_flag").alias("_flag")
    )
    joined = F.broadcast(top).join(v, F.col("violation_code") == F.col("_code"), "left")
    if local:
        out = joined.select(
            "violation_code",
            F.coalesce(F.col("violation_description"), F.col("violation_code")).alias("description"),
            F.col("_flag").alias("critical_flag"),
            F.col("citations").alias("citation_count"),
        )
        return out.orderBy(F.col("citation_count").desc(), F.col("violation_code").asc_nulls_last())
    out = joined.select(
        "violation_code",
        F.when(is_blank("violation_description"), F.col("violation_code"))
        .otherwise(F.trim("violation_description"))
        .alias("description"),
        blank_to("_flag", "Unknown").alias("critical_flag"),
        "citations",
    )
    return out.orderBy(F.col("citations").desc(), F.col("violation_code").asc())


def violation_labels(top: DataFrame, chars: int = LABEL_CHARS) -> DataFrame:
    """Chart labels: the first ``chars`` characters of each description plus an ellipsis."""
    return top.select(
        "violation_code", F.concat(F.substring("description", 1, chars), F.lit(ELLIPSIS)).alias("label")
    )


# ---------------------------------------------------------------------------
# Map
# ---------------------------------------------------------------------------


def latest_graded_visit(inspections: DataFrame, local: bool = False) -> DataFrame:
    """Per establishment, its latest graded visit: grade, score and date.

    Default: grades normalised and restricted to the known letters, latest
    date first with undated visits last.  ``local``: any non-empty stored
    grade, undated visits first.  Ties go by inspection type (NULLs last),
    then smallest id.  The pick is a ``min`` over an ordering struct, an
    aggregate with a map-side partial step, so a very busy establishment is
    reduced in every map task rather than ranked whole in one.
    """
    if local:
        v = inspections.filter(F.col("grade").isNotNull() & (F.col("grade") != ""))
        grade = F.col("grade")
        date_rank = F.col("inspection_date").isNotNull()
    else:
        grade = _norm_grade()
        v = inspections.filter(grade.isin(list(KNOWN_GRADES)))
        date_rank = F.col("inspection_date").isNull()
    pick = F.min(
        F.struct(
            date_rank.alias("r0"),
            (-F.unix_date("inspection_date")).alias("r1"),
            F.col("inspection_type").isNull().alias("r2"),
            F.col("inspection_type").alias("r3"),
            F.col("id").alias("r4"),
            grade.alias("grade"),
            F.col("score").alias("score"),
            F.col("inspection_date").alias("inspection_date"),
        )
    ).alias("p")
    return v.groupBy("camis").agg(pick).select("camis", "p.grade", "p.score", "p.inspection_date")


def latest_grade_map(
    inspections: DataFrame,
    restaurants: DataFrame,
    boroughs: Sequence[str] | None = None,
    grades: Sequence[str] | None = MAP_GRADES,
    limit: int = MAP_POINTS,
    local: bool = False,
    start=None,
    end=None,
) -> DataFrame:
    """Located establishments with their latest graded visit, the ``limit`` smallest camis.

    The grade filter applies after the pick, so an establishment whose
    latest grade is outside ``grades`` is absent even if an older visit
    qualifies.  With ``start`` or ``end``, the latest visit in that range counts.
    Default output trims names (``Unknown`` / ``Other`` for
    blanks); ``local`` keeps stored values.
    """
    in_range = inspections if start is None and end is None else _dated(inspections, start, end)
    latest = latest_graded_visit(in_range, local=local)
    if grades:
        latest = latest.filter(F.col("grade").isin(list(grades)))
    lat, lon = F.col("latitude"), F.col("longitude")
    r = restaurants.filter(
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(F.lit(MAP_LAT_RANGE[0]).cast("decimal(10,7)"), F.lit(MAP_LAT_RANGE[1]).cast("decimal(10,7)"))
        & lon.between(F.lit(MAP_LON_RANGE[0]).cast("decimal(10,7)"), F.lit(MAP_LON_RANGE[1]).cast("decimal(10,7)"))
    )
    r = _restaurants_in(r, boroughs, exact=local)
    j = r.join(latest, "camis")
    if local:
        cols = ["camis", "dba", "boro", "cuisine_description"]
    else:
        cols = [
            "camis",
            blank_to("dba", "Unknown").alias("dba"),
            blank_to("boro", "Unknown").alias("boro"),
            blank_to("cuisine_description", "Other").alias("cuisine"),
        ]
    out = j.select(*cols, "latitude", "longitude", "grade", "score", "inspection_date")
    return out.orderBy("camis").limit(limit)
