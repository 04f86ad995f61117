"""Next-grade forecast from a restaurant's latest graded visit.

The model is a table of outcome frequencies learned from every pair of
consecutive graded visits: for the earlier visit's grade, score band and
number of critical citations, how often each grade followed.  The forecast
for a restaurant is the most frequent outcome for the features of its
latest graded visit, falling back to that visit's grade for feature
combinations never seen in training.

Training is a ``groupBy`` over the pairs, so its size is the number of
feature combinations (at most 6 grades x 4 bands x 3 citation levels = 72
rows, whatever the data size); that bound is what makes broadcasting the
model safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.operators.sequence import consecutive_pairs
from inspectra.plans.insights import CRITICAL, visit_order
from inspectra.schema import KNOWN_GRADES

FEATURES = ("grade", "band", "critical")
MODEL_ROWS_BOUND = len(KNOWN_GRADES) * 4 * 3


def graded_visits(inspections: DataFrame, inspection_violations: DataFrame, violations: DataFrame) -> DataFrame:
    """Dated visits with a known grade and their features: grade, score band, critical citations."""
    g = F.upper(F.trim("grade"))
    visits = inspections.filter(F.col("inspection_date").isNotNull() & g.isin(list(KNOWN_GRADES))).select(
        "id", "camis", "inspection_date", "inspection_type", "score", g.alias("grade")
    )
    crit_codes = violations.filter(F.trim("critical_flag") == CRITICAL).select("violation_code")
    crit = (
        inspection_violations.filter(F.col("violation_code").isNotNull())
        .select("inspection_id", "violation_code")
        .distinct()
        .join(crit_codes, "violation_code", "left_semi")
        .groupBy("inspection_id")
        .agg(F.count(F.lit(1)).alias("_crit"))
        .withColumnRenamed("inspection_id", "id")
    )
    s = F.col("score")
    band = (
        F.when(s.isNull(), F.lit("none"))
        .when(s <= 13, F.lit("low"))
        .when(s <= 27, F.lit("mid"))
        .otherwise(F.lit("high"))
    )
    c = F.coalesce(F.col("_crit"), F.lit(0))
    level = F.when(c == 0, F.lit(0)).when(c == 1, F.lit(1)).otherwise(F.lit(2))
    return visits.join(crit, "id", "left").select(
        "id", "camis", "inspection_date", "inspection_type", "score", "grade", band.alias("band"), level.alias("critical")
    )


def training_pairs(visits: DataFrame) -> DataFrame:
    """(earlier visit features, next grade, next date) for consecutive graded visits."""
    pairs = consecutive_pairs(visits, "camis", visit_order(), ["grade", "band", "critical", "inspection_date"])
    return pairs.select(
        "camis",
        *[F.col(f"prev_{f}").alias(f) for f in FEATURES],
        F.col("next_grade").alias("outcome"),
        F.col("next_inspection_date").alias("outcome_date"),
    )


def fit(pairs: DataFrame) -> DataFrame:
    """Most frequent outcome per feature combination, with its share (ties by grade letter)."""
    counts = pairs.groupBy(*FEATURES, "outcome").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*FEATURES)
    ranked = counts.withColumn("_total", F.sum("_n").over(w)).withColumn(
        "_rank", F.row_number().over(w.orderBy(F.col("_n").desc(), F.col("outcome").asc()))
    )
    return ranked.filter(F.col("_rank") == 1).select(
        *FEATURES, F.col("outcome").alias("predicted_grade"), (F.col("_n") / F.col("_total")).alias("confidence")
    )


def predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Join the (bounded) model onto feature rows; unseen combinations keep their current grade."""
    j = features.join(F.broadcast(model), list(FEATURES), "left")
    return j.withColumn("predicted_grade", F.coalesce(F.col("predicted_grade"), F.col("grade")))


def latest_features(visits: DataFrame) -> DataFrame:
    """Each restaurant's latest graded visit (date, then type NULLs last, then id), as an aggregate."""
    pick = F.min(
        F.struct(
            (-F.unix_date("inspection_date")).alias("r1"),
            F.col("inspection_type").isNull().alias("r2"),
            F.col("inspection_type").alias("r3"),
            F.col("id").alias("r4"),
            *[F.col(c) for c in ("inspection_date", "score", *FEATURES)],
        )
    ).alias("p")
    return visits.groupBy("camis").agg(pick).select(
        "camis", "p.inspection_date", "p.score", *[F.col(f"p.{f}").alias(f) for f in FEATURES]
    )


def next_grade_forecast(
    inspections: DataFrame, inspection_violations: DataFrame, restaurants: DataFrame, violations: DataFrame
) -> DataFrame:
    """Per stored restaurant with a graded visit: its latest grade and the forecast next grade."""
    visits = graded_visits(inspections, inspection_violations, violations)
    model = fit(training_pairs(visits))
    latest = latest_features(visits).join(restaurants.select("camis"), "camis", "left_semi")
    out = predict(latest, model)
    return out.select(
        "camis",
        F.col("inspection_date").alias("last_inspection_date"),
        F.col("grade").alias("last_grade"),
        F.col("score").alias("last_score"),
        "predicted_grade",
        "confidence",
    )


def holdout_accuracy(
    inspections: DataFrame, inspection_violations: DataFrame, violations: DataFrame, cutoff: str
) -> DataFrame:
    """Accuracy on pairs whose next visit is on or after ``cutoff``, trained on earlier ones.

    One row: test pairs, model accuracy, and two baselines (repeat the
    current grade; always the most common training outcome).
    """
    pairs = training_pairs(graded_visits(inspections, inspection_violations, violations))
    c = F.lit(cutoff).cast("date")
    train, test = pairs.filter(F.col("outcome_date") < c), pairs.filter(F.col("outcome_date") >= c)
    model = fit(train)
    majority = train.groupBy("outcome").count().orderBy(F.col("count").desc(), "outcome").limit(1)
    scored = predict(test, model).crossJoin(F.broadcast(majority.select(F.col("outcome").alias("_major"))))
    return scored.agg(
        F.count(F.lit(1)).alias("test_pairs"),
        F.avg((F.col("predicted_grade") == F.col("outcome")).cast("double")).alias("accuracy"),
        F.avg((F.col("grade") == F.col("outcome")).cast("double")).alias("repeat_accuracy"),
        F.avg((F.col("_major") == F.col("outcome")).cast("double")).alias("majority_accuracy"),
    )
