"""Bringing stored rows up to date with what was published later.

Loads only append rows with new keys, so a stored establishment or visit keeps the details of its first
load.  The operators here find each key's newest published row, an aggregate with
a map-side step, and compare it with the stored one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.functions.text import feed_day, to_smallint
from inspectra.operators.loading import NUMERIC_CODE_COLUMNS, canonical_code, stored_coordinate
from inspectra.operators.model import feed_visit_key, stored_visit_key
from inspectra.operators.store import MATCH_KEY
from inspectra.schema import FILE_COL, RESTAURANT_COLUMNS, SEQ_COL
from inspectra.session import checkpoint_root
from inspectra.sources.store import Store, new_batch_id

DETAILS = tuple(c for c in RESTAURANT_COLUMNS if c != "camis")


def newest_per_key(rows: DataFrame, keys: Sequence[str], values: Sequence[str], published: str = "record_date") -> DataFrame:
    """``values`` of each key's row published last; NULL counts as earliest, then the last file and place decide."""
    newest = F.max(F.struct(*dict.fromkeys([published, FILE_COL, SEQ_COL, *values]))).alias("_newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_newest.{v}").alias(v) for v in values])


def refresh_restaurants(restaurants: DataFrame, clean: DataFrame, load_time: str) -> DataFrame:
    """All establishments with their newest published details, and how each changed.

    ``clean`` are cleaned feed rows.  A detail that the newest row lacks keeps its stored value.  ``change`` is
    ``new``, ``updated`` or ``unchanged``; new rows get both time stamps, updated ones only ``updated_at``.
    Refreshing the result again with the same rows changes nothing.
    """
    newest = newest_per_key(clean.where(F.col("camis").isNotNull()), ["camis"], DETAILS).withColumns(
        {c: canonical_code(c) for c in NUMERIC_CODE_COLUMNS} | {c: stored_coordinate(c) for c in ("latitude", "longitude")})
    old, new = restaurants.withColumn("_stored", F.lit(True)).alias("old"), newest.alias("new")
    value = {c: F.coalesce(F.col(f"new.{c}"), F.col(f"old.{c}")) for c in DETAILS}
    same = F.lit(True)
    for c in DETAILS:
        same = same & value[c].eqNullSafe(F.col(f"old.{c}"))
    change = F.when(F.col("_stored").isNull(), "new").when(same, "unchanged").otherwise("updated")
    now = F.lit(load_time).cast("timestamp")
    return old.join(new, F.col("old.camis") == F.col("new.camis"), "full_outer").select(
        F.coalesce("new.camis", "old.camis").alias("camis"), *[value[c].alias(c) for c in DETAILS],
        F.when(change == "new", now).otherwise(F.col("created_at")).alias("created_at"),
        F.when(change == "unchanged", F.col("updated_at")).otherwise(now).alias("updated_at"), change.alias("change"))


def outdated_visit_scores(inspections: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored visits whose score was later published differently, with the latest published score.

    Visits match by establishment, day and type, none of them NULL.  Only scores published after the stored
    row count, any dated one if that has no date.  Stored visits with the same key each give their own row.
    """
    scored = feed_visit_key(feed).withColumns({"published_score": to_smallint("score"), "published_on": feed_day("record_date")})
    known = F.col("published_score").isNotNull() & F.col("published_on").isNotNull()
    latest = newest_per_key(scored.where(known).dropna(subset=list(MATCH_KEY)), MATCH_KEY, ["published_score", "published_on"], "published_on")
    later = F.col("record_date").isNull() | (F.col("published_on") > F.col("record_date"))
    return stored_visit_key(inspections).join(latest, list(MATCH_KEY)).where(later & ~F.col("score").eqNullSafe(F.col("published_score"))).select(
        "id", "camis", F.col("score").alias("stored_score"), "published_score", "published_on")


def refresh_store(store: Store, clean: DataFrame, load_time: str) -> DataFrame:
    """Replace the store's establishments by refreshed ones, all or none; return each with its ``change``."""
    checkpoint_root(store.spark)
    refreshed = refresh_restaurants(store.read("restaurants"), clean, load_time).checkpoint()
    store.replace("restaurants", refreshed.drop("change"), new_batch_id("refresh"))
    return refreshed.select(*RESTAURANT_COLUMNS, "change")
