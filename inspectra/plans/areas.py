"""Areas compared fairly: clusters of unusual scores, and strictness once an area's mix is accounted for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.functions.text import is_blank, trim_spaces


def score_hot_spots(cells: DataFrame) -> DataFrame:
    """How far each map cell's neighbourhood lies from the mean of all cells, in standard deviations.

    ``cells`` has ``cell_lat``, ``cell_lon`` (0.01 degrees apart) and ``avg_score``.  A neighbourhood is a cell and those of
    the eight around it that exist.  ``z`` is the Getis-Ord Gi* statistic: far above 0 in clusters of
    high scores, far below in clusters of low ones, NULL where the neighbourhood is everything or no cell differs.
    """
    cells = cells.select("cell_lat", "cell_lon", "avg_score")
    step = F.explode(F.array(*(F.lit(d).cast("decimal(3,2)") for d in (-0.01, 0.0, 0.01))))
    near = lambda c: (F.col(c) + F.col(f"{c}_step")).cast("decimal(10,2)").alias(c)
    spread = cells.withColumn("cell_lat_step", step).withColumn("cell_lon_step", step).select(near("cell_lat"), near("cell_lon"), "avg_score")
    around = spread.groupBy("cell_lat", "cell_lon").agg(F.count("*").cast("int").alias("cells"), F.sum("avg_score").alias("_sum"))
    city = cells.agg(
        F.count("*").alias("n"), F.avg("avg_score").alias("m"), F.stddev_pop("avg_score").alias("s"),
        (F.min("avg_score") < F.max("avg_score")).alias("differ"))
    k = F.col("cells")
    z = (F.col("_sum") - k * F.col("m")) / (F.col("s") * F.sqrt((F.col("n") * k - k * k) / (F.col("n") - 1)))
    return cells.join(around, ["cell_lat", "cell_lon"]).crossJoin(F.broadcast(city)).select(
        "cell_lat", "cell_lon", "avg_score", "cells", F.when(F.col("differ") & (k < F.col("n")), z).alias("z"))


def _kind(c: str) -> Column:
    return F.when(~is_blank(c), F.lower(trim_spaces(c)))


def area_strictness(inspections: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each area's mean score over the score expected from its mix of inspection types and cuisines.

    A visit is expected to score what visits of its type and cuisine do on average, anywhere.  Above 1 an area is
    stricter than its mix explains.  Scores are added up per establishment and type, then per area and
    kind of visit, so the expected scores join a small table.
    """
    sums = inspections.where("score is not null").groupBy("camis", _kind("inspection_type").alias("type")).agg(
        F.count("*").alias("n"), F.sum("score").alias("total"))
    places = restaurants.select(
        "camis", _kind("cuisine_description").alias("cuisine"), *(F.when(~is_blank(c), trim_spaces(c)).alias(c) for c in ("boro", "nta")))
    mix = sums.join(places, "camis").groupBy("boro", "nta", "type", "cuisine").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    usual = mix.groupBy("type", "cuisine").agg((F.sum("total") / F.sum("n")).alias("usual")).alias("u")
    same = F.col("m.type").eqNullSafe(F.col("u.type")) & F.col("m.cuisine").eqNullSafe(F.col("u.cuisine"))
    levels = F.inline(F.array(
        F.struct(F.lit("borough").alias("level"), F.col("boro").alias("area")),
        F.struct(F.lit("neighbourhood").alias("level"), F.col("nta").alias("area"))))
    return (
        mix.alias("m").join(usual, same).select("n", "total", "usual", levels).where("area is not null")
        .groupBy("level", "area").agg(
            F.sum("n").alias("visits"), (F.sum("total") / F.sum("n")).alias("avg_score"),
            (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("expected_score"))
        .withColumn("strictness", F.when(F.col("expected_score") != 0, F.try_divide("avg_score", "expected_score"))))
