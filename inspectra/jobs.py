"""Runnable jobs: one function of ``(spark, base)`` per query.

``base`` is a folder holding the stored Parquet tables (``inspection_feed``,
``api_pages``, ``bucket_objects``, ``fetch_ledger`` and the four store
tables).  Each job reads what it needs and returns a DataFrame built from
the operators in ``inspectra.operators``, ``inspectra.plans``,
``inspectra.sources`` and ``inspectra.streaming``.  Query jobs are lazy; at
most a scalar such as the load cursor reaches the driver while planning.
Jobs that write (CSV windows, a store, a replica, stream sinks) do their
writing when called, under a fresh folder inside the cluster's shared
checkpoint folder, and return a DataFrame over what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.functions.text import feed_day, to_double, to_smallint
from inspectra.operators import cleaning, incremental, loading, model, refresh, runs, store
from inspectra.plans import areas, clusters, dashboard, forecast, insights
from inspectra.session import new_work_dir
from inspectra.sources import api_pages, csv_files, replica
from inspectra.sources.store import Store
from inspectra.streaming import feed_stream
from inspectra.schema import FEED_COLUMNS, STORE_TABLES
from inspectra.tables import Tables


def _feed(spark: SparkSession, base: str) -> DataFrame:
    """The raw feed."""
    return Tables(spark, base).inspection_feed


# ---------------------------------------------------------------------------
# Cleaning steps, each applied to the raw feed on its own
# ---------------------------------------------------------------------------


def normalize_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Null-like tokens (N/A, Unknown, --, blanks, ...) become NULL in all 27 columns."""
    return cleaning.normalize_nulls(_feed(spark, base)).select("_seq", *FEED_COLUMNS)


def strip_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """White space removed from both ends of every text value."""
    return cleaning.strip_whitespace(_feed(spark, base)).select("_seq", *FEED_COLUMNS)


def normalize_whitespace(spark: SparkSession, base: str) -> DataFrame:
    """White-space runs collapsed to one space, ends trimmed, in every text value."""
    return cleaning.normalize_whitespace(_feed(spark, base)).select("_seq", *FEED_COLUMNS)


def normalize_caps(spark: SparkSession, base: str) -> DataFrame:
    """Names, boroughs, streets and inspection types title-cased word by word."""
    return cleaning.normalize_caps(_feed(spark, base)).select("_seq", "dba", "boro", "street", "inspection_type")


def normalize_boro(spark: SparkSession, base: str) -> DataFrame:
    """The placeholder borough 0 becomes NULL."""
    return cleaning.normalize_boro(_feed(spark, base)).select("_seq", "boro")


def normalize_coords(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates as doubles with zeros and junk NULLed; location dropped where one was zero."""
    return cleaning.normalize_coords(_feed(spark, base)).select("_seq", "latitude", "longitude", "location")


def parse_dates(spark: SparkSession, base: str) -> DataFrame:
    """The three dates rewritten as yyyy-MM-dd HH:mm:ss when readable, else kept as text."""
    return cleaning.parse_dates(_feed(spark, base)).select("_seq", "inspection_date", "grade_date", "record_date")


def infer_dates(spark: SparkSession, base: str) -> DataFrame:
    """A NULL inspection or grade date filled from the other one."""
    return cleaning.infer_dates(_feed(spark, base)).select("_seq", "inspection_date", "grade_date")


def infer_grades(spark: SparkSession, base: str) -> DataFrame:
    """A NULL grade filled from the score band."""
    return cleaning.infer_grades(_feed(spark, base)).select("_seq", "grade")


def clean_phone(spark: SparkSession, base: str) -> DataFrame:
    """Phone numbers reduced to exactly ten digits, or NULL."""
    return cleaning.clean_phone(_feed(spark, base)).select("_seq", "phone")


def validate_types(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose numeric and grade columns hold values of the right type."""
    return cleaning.validate_types(_feed(spark, base)).select("_seq")


def drop_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Rows that have both an establishment id and a name."""
    return cleaning.drop_nulls(_feed(spark, base)).select("_seq")


def remove_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The first of each group of rows repeated within one file."""
    return cleaning.remove_duplicates(_feed(spark, base), places_only=True).select("_seq", "_file")


def typed_feed(spark: SparkSession, base: str) -> DataFrame:
    """The feed with declared types: days, smallint score, double coordinates; bad values NULL."""
    f = _feed(spark, base)
    return f.select(
        "_seq",
        feed_day("inspection_date").alias("inspection_date"),
        feed_day("grade_date").alias("grade_date"),
        feed_day("record_date").alias("record_date"),
        to_smallint("score").alias("score"),
        to_double("latitude").alias("latitude"),
        to_double("longitude").alias("longitude"),
    )


# ---------------------------------------------------------------------------
# Normalisation of the raw feed
# ---------------------------------------------------------------------------


def build_restaurants(spark: SparkSession, base: str) -> DataFrame:
    """One establishment per camis from its first feed row."""
    return model.build_restaurants(_feed(spark, base))


def build_violations(spark: SparkSession, base: str) -> DataFrame:
    """One row per violation code from its first citation."""
    return model.build_violations(_feed(spark, base))


def build_inspections(spark: SparkSession, base: str) -> DataFrame:
    """One visit per establishment, date and type from the visit's first row."""
    return model.build_inspections(_feed(spark, base))


def build_inspection_violations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct fully keyed (visit, code) citations."""
    return model.build_inspection_violations(_feed(spark, base))


def surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Stable unique 64-bit ids for the feed's distinct visit keys."""
    return model.surrogate_keys(_feed(spark, base))


# ---------------------------------------------------------------------------
# Dashboard
# ---------------------------------------------------------------------------


def summary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures with the trimmed, upper-cased grade A rate."""
    t = Tables(spark, base)
    return dashboard.summary_metrics(t.restaurants, t.inspections)


def summary_metrics_local(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures with the exact grade A rate over all non-NULL grades."""
    t = Tables(spark, base)
    return dashboard.summary_metrics(t.restaurants, t.inspections, local=True)


def borough_list(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct trimmed non-blank boroughs."""
    return dashboard.borough_list(Tables(spark, base).restaurants)


def borough_list_local(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct stored boroughs."""
    return dashboard.borough_list(Tables(spark, base).restaurants, local=True)


def grade_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Visits per known grade."""
    t = Tables(spark, base)
    return dashboard.grade_distribution(t.inspections, t.restaurants)


def grade_distribution_local(spark: SparkSession, base: str) -> DataFrame:
    """Visits per stored non-empty grade value."""
    t = Tables(spark, base)
    return dashboard.grade_distribution(t.inspections, t.restaurants, local=True)


def grade_share(spark: SparkSession, base: str) -> DataFrame:
    """Each known grade's share of all counted visits."""
    t = Tables(spark, base)
    return dashboard.grade_share(t.inspections, t.restaurants)


def score_by_borough(spark: SparkSession, base: str) -> DataFrame:
    """Average score and scored visits per trimmed borough."""
    t = Tables(spark, base)
    return dashboard.score_by_borough(t.inspections, t.restaurants)


def score_by_borough_local(spark: SparkSession, base: str) -> DataFrame:
    """Average score and scored visits per stored borough value."""
    t = Tables(spark, base)
    return dashboard.score_by_borough(t.inspections, t.restaurants, local=True)


def score_trend(spark: SparkSession, base: str) -> DataFrame:
    """Average score per calendar month."""
    t = Tables(spark, base)
    return dashboard.score_trend(t.inspections, t.restaurants)


def score_trend_local(spark: SparkSession, base: str) -> DataFrame:
    """Monthly average score for establishments whose stored borough is exactly Queens."""
    t = Tables(spark, base)
    return dashboard.score_trend(t.inspections, t.restaurants, boroughs=["Queens"], local=True)


def score_by_cuisine(spark: SparkSession, base: str) -> DataFrame:
    """The 25 worst cuisines by rounded average among those with 20 or more scored visits."""
    t = Tables(spark, base)
    return dashboard.score_by_cuisine(t.inspections, t.restaurants)


def score_by_cuisine_local(spark: SparkSession, base: str) -> DataFrame:
    """The 25 worst stored cuisine values among those with 20 or more scored visits."""
    t = Tables(spark, base)
    return dashboard.score_by_cuisine(t.inspections, t.restaurants, min_inspections=20, local=True)


def top_violations(spark: SparkSession, base: str) -> DataFrame:
    """The ten most cited codes with trimmed description and flag."""
    t = Tables(spark, base)
    return dashboard.top_violations(t.inspection_violations, t.inspections, t.restaurants, t.violations)


def top_violations_local(spark: SparkSession, base: str) -> DataFrame:
    """The ten most cited codes, NULL codes grouped, stored values kept."""
    t = Tables(spark, base)
    return dashboard.top_violations(
        t.inspection_violations, t.inspections, t.restaurants, t.violations, limit=10, local=True
    )


def violation_labels(spark: SparkSession, base: str) -> DataFrame:
    """Sixty-character chart labels for the ten most cited codes."""
    return dashboard.violation_labels(top_violations(spark, base))


def latest_grade_map(spark: SparkSession, base: str) -> DataFrame:
    """Located establishments whose latest known grade is A, B or C (8,000 smallest camis)."""
    t = Tables(spark, base)
    return dashboard.latest_grade_map(t.inspections, t.restaurants)


def latest_grade_map_local(spark: SparkSession, base: str) -> DataFrame:
    """The map as stored values give it, undated visits winning the pick."""
    t = Tables(spark, base)
    return dashboard.latest_grade_map(t.inspections, t.restaurants, local=True)


# ---------------------------------------------------------------------------
# Store deltas and integrity
# ---------------------------------------------------------------------------


def new_restaurants(spark: SparkSession, base: str) -> DataFrame:
    """Feed establishments the store does not hold yet."""
    t = Tables(spark, base)
    return store.new_restaurants(_feed(spark, base), t.restaurants).select("camis", "dba", "boro", "phone")


def new_violation_codes(spark: SparkSession, base: str) -> DataFrame:
    """Feed violation codes absent from the stored code list."""
    t = Tables(spark, base)
    return store.new_violation_codes(_feed(spark, base), t.violations)


def new_visits(spark: SparkSession, base: str) -> DataFrame:
    """Feed visits whose normalised key is not stored yet."""
    t = Tables(spark, base)
    return store.new_visits(_feed(spark, base), t.inspections)


def resolve_inspection_ids(spark: SparkSession, base: str) -> DataFrame:
    """Stored visit ids of the feed's complete visit keys."""
    t = Tables(spark, base)
    return store.resolve_inspection_ids(_feed(spark, base), t.inspections)


def new_citations(spark: SparkSession, base: str) -> DataFrame:
    """Feed citations of stored visits that the store does not hold yet."""
    t = Tables(spark, base)
    return store.new_citations(_feed(spark, base), t.inspections, t.inspection_violations)


def integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Failures per key, not-null, uniqueness and reference rule of the store."""
    t = Tables(spark, base)
    return store.integrity_report(t.restaurants, t.violations, t.inspections, t.inspection_violations)


# ---------------------------------------------------------------------------
# Incremental bookkeeping and file listings
# ---------------------------------------------------------------------------

# The clock of the stored listing and ledger: the run these tables describe.
LISTING_TIME = "2026-01-02T06:00:00Z"
LISTING_DAY = "2026-01-02"


def high_water_mark(spark: SparkSession, base: str) -> DataFrame:
    """Latest stored publication date with the load and fetch fallbacks."""
    return incremental.high_water_mark(Tables(spark, base).inspections)


def incremental_filter(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows published strictly after the once-read load cursor."""
    t = Tables(spark, base)
    cursor = incremental.read_cursor(t.inspections)
    return incremental.incremental_filter(_feed(spark, base), cursor).select("_seq", "_file")


def pending_windows(spark: SparkSession, base: str) -> DataFrame:
    """Fetch windows from the cursor to the listing day that the ledger lacks."""
    t = Tables(spark, base)
    return incremental.pending_windows(t.inspections, t.fetch_ledger, LISTING_DAY)


def list_csv_files(spark: SparkSession, base: str) -> DataFrame:
    """Stored objects of each bucket whose names end in .csv."""
    return incremental.list_csv_files(Tables(spark, base).bucket_objects)


def recent_files(spark: SparkSession, base: str) -> DataFrame:
    """Raw CSV files created or updated within 23 hours of the listing time."""
    return incremental.recent_files(Tables(spark, base).bucket_objects, LISTING_TIME)


def unprocessed_files(spark: SparkSession, base: str) -> DataFrame:
    """Raw CSV files without a clean file of the same name."""
    return incremental.unprocessed_files(Tables(spark, base).bucket_objects)


# ---------------------------------------------------------------------------
# API pages
# ---------------------------------------------------------------------------


def json_records_scan(spark: SparkSession, base: str) -> DataFrame:
    """One row per record of every successful API page."""
    return api_pages.json_records_scan(Tables(spark, base).api_pages)


# ---------------------------------------------------------------------------
# Analytics
# ---------------------------------------------------------------------------


def restaurant_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Visits, scored visits, rounded mean score and latest date per establishment."""
    return insights.restaurant_rollup(Tables(spark, base).inspections)


def restaurant_density(spark: SparkSession, base: str) -> DataFrame:
    """Establishments and mean visit score per neighbourhood code."""
    t = Tables(spark, base)
    return insights.restaurant_density(t.restaurants, t.inspections)


def density_score_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation across neighbourhoods of establishment count and mean score."""
    return insights.density_score_correlation(restaurant_density(spark, base))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Scored visits per five-point bucket."""
    return insights.score_histogram(Tables(spark, base).inspections)


def geo_score_cells(spark: SparkSession, base: str) -> DataFrame:
    """0.01-degree map cells with 20 or more scored visits and their mean score."""
    t = Tables(spark, base)
    return insights.geo_score_cells(t.restaurants, t.inspections)


def filtered_score_trend(spark: SparkSession, base: str) -> DataFrame:
    """Monthly mean score of initial cycle inspections of pizza places."""
    t = Tables(spark, base)
    return insights.filtered_score_trend(
        t.inspections, t.restaurants, types=["Cycle / Initial Inspection"], cuisines=["Pizza"]
    )


def last_updated(spark: SparkSession, base: str) -> DataFrame:
    """Time of the latest stored change."""
    t = Tables(spark, base)
    return insights.last_updated(t.restaurants, t.violations, t.inspections, t.inspection_violations)


def grade_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often a grade follows another at consecutive graded visits."""
    return insights.grade_transitions(Tables(spark, base).inspections)


def repeat_violations(spark: SparkSession, base: str) -> DataFrame:
    """Codes cited at consecutive visits of the same establishment."""
    t = Tables(spark, base)
    return insights.repeat_violations(t.inspections, t.inspection_violations)


def violation_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Visits citing each pair of different codes together."""
    return insights.violation_cooccurrence(Tables(spark, base).inspection_violations)


def critical_visit_share(spark: SparkSession, base: str) -> DataFrame:
    """Visits and visits with a critical citation per month and borough."""
    t = Tables(spark, base)
    return insights.critical_visit_share(t.inspections, t.restaurants, t.inspection_violations, t.violations)


def score_quantiles_by_borough(spark: SparkSession, base: str) -> DataFrame:
    """Score quartiles per borough."""
    t = Tables(spark, base)
    return insights.score_quantiles_by_borough(t.inspections, t.restaurants)


def publication_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of publication lag per visit year."""
    return insights.publication_lag_quantiles(_feed(spark, base))


def monthly_restaurants_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct establishments inspected per month."""
    return insights.monthly_restaurants_approx(_feed(spark, base))


def fetch_window_pages(spark: SparkSession, base: str) -> DataFrame:
    """Land the API pages as raw window CSVs plus ledger entries; return the landed records."""
    work = new_work_dir(spark, "fetch")
    return api_pages.land_windows(
        Tables(spark, base).api_pages, f"{work}/raw", f"{work}/fetch_ledger", LISTING_TIME
    )


def window_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Write the raw feed as one header CSV per window file and read every file back by header."""
    root, feed = f"{new_work_dir(spark, 'windows')}/raw", _feed(spark, base)
    csv_files.write_window_csv(feed, root, partitions=csv_files.parts_for(feed))
    return csv_files.read_window_csv(spark, root)


def restaurant_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Establishments with the smallest camis of their phone / tax-lot component."""
    return clusters.restaurant_clusters(Tables(spark, base).restaurants)


def next_grade_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast next letter grade per restaurant from its latest graded visit."""
    t = Tables(spark, base)
    return forecast.next_grade_forecast(t.inspections, t.inspection_violations, t.restaurants, t.violations)


# ---------------------------------------------------------------------------
# Pipelines: runs that write files, a store, a replica or stream sinks
# ---------------------------------------------------------------------------

# Load-time stamp used for rows appended by the pipeline jobs.
LOAD_TIME = LISTING_TIME


def _land_raw(spark: SparkSession, base: str, work: str) -> str:
    """The raw bucket of one run: each window of the feed as a header CSV."""
    root, feed = f"{work}/raw", _feed(spark, base)
    csv_files.write_window_csv(feed, root, partitions=csv_files.parts_for(feed))
    return root


def clean_raw_files(spark: SparkSession, base: str) -> DataFrame:
    """Clean every raw window without a clean file yet; report each file's outcome."""
    work = new_work_dir(spark, "clean")
    raw_root = _land_raw(spark, base, work)
    pending = incremental.unprocessed_files(Tables(spark, base).bucket_objects)
    report = runs.clean_raw_files(spark, raw_root, f"{work}/clean", pending=pending)
    written = csv_files.read_window_csv(spark, f"{work}/clean").groupBy(F.col("_file").alias("file")).agg(
        F.count(F.lit(1)).alias("clean_rows")
    )
    return runs.pending_report(report, pending).join(written, "file", "left").select("file", "status", "error", F.col("rows").alias("raw_rows"), F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"))


def file_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Clean every raw window without a clean file yet; report each file's outcome, then totals."""
    work = new_work_dir(spark, "report")
    pending = incremental.unprocessed_files(Tables(spark, base).bucket_objects)
    report = runs.clean_raw_files(spark, _land_raw(spark, base, work), f"{work}/clean", pending=pending)
    return runs.report_with_totals(runs.pending_report(report, pending))


def cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows removed by the key, duplicate and cursor rules in one clean-and-load run."""
    t = Tables(spark, base)
    return runs.cleaning_audit(_feed(spark, base), incremental.read_cursor(t.inspections))


def _store_from(spark: SparkSession, base: str, work: str) -> Store:
    t = Tables(spark, base)
    store = Store(spark, f"{work}/store")
    store.initialise({name: getattr(t, name) for name in STORE_TABLES})
    return store


def load_store_batch(spark: SparkSession, base: str) -> DataFrame:
    """Clean the feed and load rows newer than the cursor into a copy of the store."""
    store = _store_from(spark, base, new_work_dir(spark, "load"))
    result = loading.clean_and_load(store, _feed(spark, base), LOAD_TIME)
    return loading.load_report(spark, result)


def incremental_daily_run(spark: SparkSession, base: str) -> DataFrame:
    """Stream new raw windows into a copy of the store, twice: the second run adds nothing.

    Returns per table the rows held after the first run and after the rerun.
    """
    work = new_work_dir(spark, "daily")
    store = _store_from(spark, base, work)
    feed_stream.land_windows_parquet(_feed(spark, base), f"{work}/landing")
    feed_stream.run_daily(spark, f"{work}/landing", f"{work}/checkpoint", store, LOAD_TIME)
    first = {name: df.count() for name, df in store.tables().items()}
    feed_stream.run_daily(spark, f"{work}/landing", f"{work}/checkpoint", store, LOAD_TIME)
    parts = [
        df.agg(F.count(F.lit(1)).alias("after_rerun")).select(
            F.lit(name).alias("table_name"), F.lit(first[name]).cast("long").alias("after_first_run"), "after_rerun"
        )
        for name, df in store.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_sync(spark: SparkSession, base: str) -> DataFrame:
    """Copy the four store tables to a replica and raise its ready flag after the last copy."""
    t = Tables(spark, base)
    root = f"{new_work_dir(spark, 'replica')}/replica"
    return replica.snapshot_sync(spark, {name: getattr(t, name) for name in STORE_TABLES}, root)


def streaming_citation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Citations per code over the feed read as a stream of window files."""
    work = new_work_dir(spark, "counts")
    feed_stream.land_windows_parquet(_feed(spark, base), f"{work}/landing")
    return feed_stream.run_citation_counts(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/out")


def streaming_feed_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct feed row once across all window files, as its first (_seq, _file)."""
    work = new_work_dir(spark, "dedup")
    feed_stream.land_windows_parquet(_feed(spark, base), f"{work}/landing")
    return feed_stream.run_feed_dedup(spark, f"{work}/landing", f"{work}/checkpoint", f"{work}/out")


def inspection_type_mix(spark: SparkSession, base: str) -> DataFrame:
    """Visits and mean score per month and inspection type."""
    return insights.inspection_type_mix(Tables(spark, base).inspections)


def yearly_grade_a_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of graded visits graded A per year and borough."""
    t = Tables(spark, base)
    return insights.yearly_grade_a_share(t.inspections, t.restaurants)


def score_hot_spots(spark: SparkSession, base: str) -> DataFrame:
    """Map cells with how unusual the scores around them are."""
    return areas.score_hot_spots(geo_score_cells(spark, base))


def area_strictness(spark: SparkSession, base: str) -> DataFrame:
    """Boroughs and neighbourhoods by mean score over what their mix of visits explains."""
    t = Tables(spark, base)
    return areas.area_strictness(t.inspections, t.restaurants)


def outdated_visit_scores(spark: SparkSession, base: str) -> DataFrame:
    """Stored visits whose score was later published differently."""
    t = Tables(spark, base)
    return refresh.outdated_visit_scores(t.inspections, _feed(spark, base))


def refresh_restaurants(spark: SparkSession, base: str) -> DataFrame:
    """Replace the establishments in a copy of the store by their newest details; return each with its change."""
    store = _store_from(spark, base, new_work_dir(spark, "refresh"))
    return refresh.refresh_store(store, cleaning.clean_pipeline(_feed(spark, base)), LOAD_TIME)


def cleaning_outcome_per_file(spark: SparkSession, base: str) -> DataFrame:
    """Clean every raw file, those without rows included, and report its outcome and its rows dropped per reason."""
    feed = _feed(spark, base)
    listed = incremental.list_csv_files(Tables(spark, base).bucket_objects).where("bucket = 'raw'")
    return runs.clean_every_file(feed, listed.select("name"), f"{new_work_dir(spark, 'outcome')}/clean")
