"""Sources, sinks, loads and streams: round trips, reloads, recovery and restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from inspectra.operators import cleaning, runs
from inspectra.schema import FEED_COLUMNS, STORE_TABLES
from inspectra.sources import api_pages, csv_files, replica
from inspectra.tables import Tables, read_table


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def feed_of(spark, rows):
    data = [tuple(r.get(c) for c in FEED_COLUMNS) + (r.get("_file", "a.csv"), r.get("_seq", i)) for i, r in enumerate(rows)]
    schema = ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", _file string, _seq bigint"
    return spark.createDataFrame(data, schema)


def test_window_csv_round_trip_keeps_awkward_text(spark):
    # Made-up values chosen to stress CSV quoting.
    awkward = ['a, "quoted"\nnext line', "  padded\t", "Ünïcödé ✓", "", None, '""', "x\r\ny"]
    rows = [{"dba": v, "_file": "w1.csv" if i % 2 else "w2.csv", "_seq": i} for i, v in enumerate(awkward)]
    root = scratch() + "/raw"
    csv_files.write_window_csv(feed_of(spark, rows), root)
    back = {r["_seq"]: r["dba"] for r in csv_files.read_window_csv(spark, root).collect()}
    assert back == {i: (None if v == "" else v) for i, v in enumerate(awkward)}


def test_windows_are_written_compressed_by_more_tasks_for_more_rows(spark, monkeypatch):
    root = scratch() + "/raw"
    rows = feed_of(spark, [{"camis": str(i), "_file": "w.csv", "_seq": i} for i in range(40)])
    monkeypatch.setattr(csv_files, "PART_ROWS", 2)
    assert csv_files.parts_for(rows) == 20
    csv_files.write_window_csv(rows, root, partitions=20)
    files = csv_files.window_files(spark, root)
    assert len(files) > 8 and all(path.endswith(".csv.gz") for path in files)
    assert csv_files.read_window_csv(spark, root).count() == 40


def test_window_csv_rewrite_replaces_only_that_window(spark):
    root = scratch() + "/raw"
    csv_files.write_window_csv(feed_of(spark, [{"dba": "old", "_file": "w1.csv"}, {"dba": "keep", "_file": "w2.csv"}]), root)
    csv_files.write_window_csv(feed_of(spark, [{"dba": "new", "_file": "w1.csv"}]), root)
    back = sorted((r["_file"], r["dba"]) for r in csv_files.read_window_csv(spark, root).collect())
    assert back == [("w1.csv", "new"), ("w2.csv", "keep")]


def test_file_report_withholds_a_broken_file(spark):
    root = scratch() + "/raw"
    csv_files.write_window_csv(feed_of(spark, [{"camis": "1", "dba": "X", "_file": "good.csv"}]), root)
    # A deliberately broken raw file for the test: wrong header and a short record.
    import os

    os.makedirs(f"{root}/_file=bad.csv")
    with open(f"{root}/_file=bad.csv/part-0.csv", "w") as fh:
        fh.write('"camis","dba"\n"1"\n')
    report = {r["file"]: r for r in runs.raw_file_report(spark, root).collect()}
    assert report["good.csv"]["status"] == "ok" and report["good.csv"]["rows"] == 1
    assert report["bad.csv"]["status"] == "failed" and "header" in report["bad.csv"]["error"]
    totals = runs.report_with_totals(runs.raw_file_report(spark, root)).filter("kind = 'total'").first()
    assert (totals["files"], totals["succeeded"], totals["failed"], totals["rows"]) == (2, 1, 1, 1)


def test_raw_files_with_other_layouts_are_cleaned_and_broken_ones_reported(spark):
    import os

    work = scratch()
    # Made-up raw files: columns in another order, some missing, one without a name, 300 columns, no content, and a long record.
    files = {
        "reordered.csv": ",".join(reversed(FEED_COLUMNS)) + "\n" + "," * (len(FEED_COLUMNS) - 2) + "JOE,1\n",
        "missing.csv": "camis,dba\n2,ANN\n",
        "blank.csv": ",camis,dba\n0,3,BOB\n",
        "wide.csv": ",".join([*(f"x{i}" for i in range(298)), "camis", "dba"]) + "\n" + "," * 298 + "4,EVE\n",
        "empty.csv": "",
        "long.csv": "camis,dba\n5,TOM,more\n6,KIM\n",
    }
    for name, text in files.items():
        os.makedirs(f"{work}/raw/_file={name}")
        with open(f"{work}/raw/_file={name}/part-0.csv", "w") as fh:
            fh.write(text)
    report = runs.clean_raw_files(spark, f"{work}/raw", f"{work}/clean")
    errors = {r["file"]: r["error"] for r in report.collect()}
    good = {n: None for n in ("reordered.csv", "missing.csv", "blank.csv", "wide.csv")}
    assert errors == {**good, "empty.csv": "no header", "long.csv": "1 records do not match the header"}
    clean = csv_files.read_window_csv(spark, f"{work}/clean").collect()
    assert sorted((r["_file"], r["camis"], r["dba"]) for r in clean) == [
        ("blank.csv", "3", "Bob"), ("missing.csv", "2", "Ann"), ("reordered.csv", "1", "Joe"), ("wide.csv", "4", "Eve")]
    total = runs.report_with_totals(report).where("kind = 'total'").first()
    assert (total["files"], total["succeeded"], total["failed"], total["rows"]) == (6, 4, 2, 4)


def test_json_scan_ignores_error_bodies_and_matches_keys_exactly(spark):
    pages = spark.createDataFrame(
        [
            (1, "w.csv", 0, 2, 200, json.dumps([{"camis": "1", "CAMIS": "9", "dba": None, "x": "y"}, {"boro": "Q"}])),
            (2, "w.csv", 2, 2, 200, json.dumps([])),
            (3, "v.csv", 0, 2, 500, json.dumps({"error": "boom", "camis": "7"})),
            (4, "u.csv", 0, 2, 200, json.dumps({"camis": "8"})),
        ],
        "request_id long, window_name string, page_offset long, page_limit int, http_status int, body string",
    )
    out = [(r["request_id"], r["position"], r["camis"], r["boro"]) for r in api_pages.json_records_scan(pages).collect()]
    assert sorted(out) == [(1, 0, "1", None), (1, 1, None, "Q")]
    windows = {r["window_name"] for r in api_pages.fetch_window_pages(pages).collect()}
    assert windows == {"w.csv"}


def test_landing_records_successful_windows_even_if_empty(spark):
    pages = spark.createDataFrame(
        [
            (1, "w.csv", 0, 2, 200, json.dumps([{"camis": "1"}])),
            (2, "e.csv", 0, 2, 200, json.dumps([])),
            (3, "f.csv", 0, 2, 200, json.dumps([{"camis": "2"}])),
            (4, "f.csv", 2, 2, 503, json.dumps({"error": "busy"})),
        ],
        "request_id long, window_name string, page_offset long, page_limit int, http_status int, body string",
    )
    work = scratch()
    api_pages.land_windows(pages, f"{work}/raw", f"{work}/ledger", "2026-01-02T06:00:00Z")
    ledger = {r["name"] for r in spark.read.parquet(f"{work}/ledger").collect()}
    assert ledger == {"w.csv", "e.csv"}
    files = {r["_file"] for r in csv_files.read_window_csv(spark, f"{work}/raw").collect()}
    assert files == {"w.csv"}


def test_snapshot_sync_copies_everything_and_sets_the_flag(spark, sf0001):
    t = Tables(spark, sf0001)
    root = scratch() + "/replica"
    out = {r[0]: r[1] for r in replica.snapshot_sync(spark, {n: getattr(t, n) for n in STORE_TABLES}, root).collect()}
    assert out == {n: getattr(t, n).count() for n in STORE_TABLES}
    assert replica.is_ready(spark, root)
    assert spark.read.parquet(f"{root}/inspections").schema == t.inspections.schema


def test_rest_source_pages_windows_and_reports_failures(spark):
    import os

    from inspectra.sources import rest

    root = scratch() + "/responses"
    # Recorded responses made up for the test: window one has 3 records over
    # two pages of 2, window two has no recorded response (a failure).
    w1 = "2024-01-01_2024-01-02.csv"
    os.makedirs(f"{root}/{w1}")
    with open(f"{root}/{w1}/0.json", "w") as fh:
        json.dump([{"camis": "1", "dba": "A"}, {"camis": "2", "extra": "x"}], fh)
    with open(f"{root}/{w1}/2.json", "w") as fh:
        json.dump([{"camis": "3", "score": 7}], fh)
    rest.register(spark)
    df = (
        spark.read.format("inspection_api")
        .option("transport", "files")
        .option("path", root)
        .option("windows", f"{w1},2024-01-03_2024-01-04.csv")
        .option("page_size", "2")
        .option("delay", "0")
        .load()
    )
    rows = df.collect()
    capped = df.sparkSession.read.format("inspection_api").options(
        transport="files", path=root, windows=f"{w1},2024-01-03_2024-01-04.csv", page_size="2", delay="0",
        max_windows_in_flight="1",
    ).load()
    assert capped.rdd.getNumPartitions() == 1 and sorted(map(tuple, capped.collect())) == sorted(map(tuple, rows))
    ok = sorted((r["window_name"], r["page_offset"], r["position"], r["camis"], r["score"]) for r in rows if r["error"] is None)
    assert ok == [(w1, 0, 0, "1", None), (w1, 0, 1, "2", None), (w1, 2, 0, "3", "7")]
    failed = [r["window_name"] for r in rows if r["error"] is not None]
    assert failed == ["2024-01-03_2024-01-04.csv"]
    narrowed = df.filter(F.col("window_name").isin([w1]))
    assert df.rdd.getNumPartitions() == 2 and narrowed.rdd.getNumPartitions() == 1
    only = narrowed.select("window_name", "error").collect()
    assert {tuple(r) for r in only} == {(w1, None)}


def test_catalog_tables_and_parameterised_sql(spark, sf0001):
    from inspectra.sources import catalog

    root = scratch() + "/catalog"
    names = catalog.create_tables(spark, root, database="inspectra_test")
    assert {"restaurants", "violations", "inspections", "inspection_violations"} <= set(names)
    assert catalog.create_tables(spark, root, database="inspectra_test") == names
    t = Tables(spark, sf0001)
    df = catalog.run_query(
        spark,
        "SELECT count(*) AS n FROM r WHERE trim(boro) IN (SELECT explode(:boros)) AND camis > :low",
        {"boros": F.array(F.lit("Queens"), F.lit("QUEENS")), "low": "0"},
        {"r": t.restaurants},
    )
    expected = t.restaurants.filter(F.trim("boro").isin(["Queens", "QUEENS"]) & (F.col("camis") > "0")).count()
    assert df.first()["n"] == expected


def test_csv_files_are_read_by_header_name(spark):
    import os

    root = scratch() + "/mixed"
    os.makedirs(root)
    # Two made-up raw files whose columns come in different orders and sets.
    with open(f"{root}/one.csv", "w") as fh:
        fh.write('camis,dba,boro\n1,"A, Inc",QUEENS\n2,,BRONX\n')
    with open(f"{root}/two.csv", "w") as fh:
        fh.write('boro,camis,grade\nBROOKLYN,3,A\n')
    got = sorted(
        (r["camis"], r["dba"], r["boro"], r["grade"]) for r in csv_files.read_csv_by_header(spark, root).collect()
    )
    assert got == [("1", "A, Inc", "QUEENS", None), ("2", None, "BRONX", None), ("3", None, "BROOKLYN", "A")]


def test_blank_and_many_header_cells_keep_their_places(spark):
    import os

    root = scratch() + "/wide"
    os.makedirs(root)
    # Made-up raw files: one with a blank first header cell, one with 300 columns.
    with open(f"{root}/blank.csv", "w") as fh:
        fh.write(",camis,dba\n0,111,Joe\n")
    with open(f"{root}/wide.csv", "w") as fh:
        fh.write(",".join([*(f"x{i}" for i in range(299)), "camis"]) + "\n" + "," * 299 + "222\n")
    out = csv_files.read_csv_by_header(spark, root)
    assert sorted((r["camis"], r["dba"]) for r in out.collect()) == [("111", "Joe"), ("222", None)]
    assert "x298" in out.columns


def test_landing_twice_keeps_ledger_names_unique(spark):
    pages = spark.createDataFrame(
        [(1, "w.csv", 0, 2, 200, json.dumps([{"camis": "1"}]))],
        "request_id long, window_name string, page_offset long, page_limit int, http_status int, body string",
    )
    work = scratch()
    for _ in range(2):
        api_pages.land_windows(pages, f"{work}/raw", f"{work}/ledger", "2026-01-02T06:00:00Z")
    assert [r["name"] for r in spark.read.parquet(f"{work}/ledger").collect()] == ["w.csv"]
    assert csv_files.read_window_csv(spark, f"{work}/raw").count() == 1


def test_clean_raw_files_equals_the_pipeline_on_pending_windows(spark, sf0001):
    feed = read_table(spark, sf0001, "inspection_feed")
    files = sorted(r[0] for r in feed.select("_file").distinct().collect())
    pending = spark.createDataFrame([(f,) for f in files[::2]], "name string")
    work = scratch()
    csv_files.write_window_csv(feed, f"{work}/raw")
    runs.clean_raw_files(spark, f"{work}/raw", f"{work}/clean", pending=pending)
    got = csv_files.read_window_csv(spark, f"{work}/clean")
    # Brute force: clean the pending windows' rows directly; values as text, "" read back as NULL.
    want = cleaning.clean_pipeline(feed.filter(F.col("_file").isin(files[::2])))
    want = want.select("_file", "_seq", *[F.when(F.col(c).cast("string") != "", F.col(c).cast("string")).alias(c) for c in FEED_COLUMNS])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_cleaning_audit_matches_step_by_step_counts(spark, sf0001):
    import datetime as dt

    from inspectra.functions.text import feed_day

    feed = read_table(spark, sf0001, "inspection_feed")
    cursor = dt.date(2022, 1, 1)
    got = {r["rule"]: (r["rows_in"], r["rows_removed"]) for r in runs.cleaning_audit(feed, cursor).collect()}
    checked = cleaning.before_key_check(feed)
    keyed = cleaning.drop_nulls(checked)
    deduped = cleaning.remove_duplicates(keyed)
    kept = deduped.filter(feed_day("record_date") > F.lit(cursor))
    n0, n1, n2, n3 = checked.count(), keyed.count(), deduped.count(), kept.count()
    assert got == {
        "drop_nulls": (n0, n0 - n1),
        "remove_duplicates": (n1, n1 - n2),
        "incremental_filter": (n2, n2 - n3),
    }


def test_fetch_pending_lands_successes_and_keeps_failures_pending(spark):
    import datetime as dt
    import os

    from inspectra.sources.fetch import fetch_pending

    root = scratch() + "/responses"
    # Made-up recorded responses: one window with a record, one empty, one missing (fails).
    full, empty = "2024-01-01_2024-01-02.csv", "2024-01-03_2024-01-04.csv"
    for name, body in ((full, [{"camis": "1", "dba": "A"}]), (empty, [])):
        os.makedirs(f"{root}/{name}")
        with open(f"{root}/{name}/0.json", "w") as fh:
            json.dump(body, fh)
    D = dt.date
    pending = spark.createDataFrame(
        [(D(2024, 1, 1), D(2024, 1, 2), full), (D(2024, 1, 3), D(2024, 1, 4), empty), (D(2024, 1, 5), D(2024, 1, 6), "2024-01-05_2024-01-06.csv")],
        "window_start date, window_end date, name string",
    )
    work = scratch()
    report = fetch_pending(
        spark, pending, {"transport": "files", "path": root, "page_size": "10", "delay": "0"},
        f"{work}/raw", f"{work}/ledger", "2026-01-02T06:00:00Z",
    )
    got = {r["name"]: (r["status"], r["records"]) for r in report.collect()}
    assert got == {full: ("ok", 1), empty: ("ok", 0), "2024-01-05_2024-01-06.csv": ("failed", 0)}
    assert sorted(r["name"] for r in spark.read.parquet(f"{work}/ledger").collect()) == [full, empty]
    landed = csv_files.read_window_csv(spark, f"{work}/raw").collect()
    assert [(r["_file"], r["camis"], r["dba"]) for r in landed] == [(full, "1", "A")]


def test_rest_stream_fetches_each_complete_window_once(spark):
    import os

    from inspectra.sources import rest

    root = scratch()
    # Made-up recorded responses for three two-day windows.
    bodies = {
        "2024-01-01_2024-01-02.csv": [{"camis": "1"}],
        "2024-01-03_2024-01-04.csv": [{"camis": "2"}, {"camis": "3"}],
        "2024-01-05_2024-01-06.csv": [{"camis": "4"}],
    }
    for name, body in bodies.items():
        os.makedirs(f"{root}/r/{name}")
        with open(f"{root}/r/{name}/0.json", "w") as fh:
            json.dump(body, fh)
    rest.register(spark)

    def run(last):
        df = (
            spark.readStream.format("inspection_api")
            .options(transport="files", path=f"{root}/r", windows=",".join(list(bodies)[:last]), delay="0")
            .load()
        )
        q = (
            df.writeStream.format("parquet")
            .option("path", f"{root}/out")
            .option("checkpointLocation", f"{root}/ck")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return sorted(r["camis"] for r in spark.read.parquet(f"{root}/out").collect())

    assert run(2) == ["1", "2", "3"]
    os.rename(f"{root}/r/2024-01-05_2024-01-06.csv", f"{root}/r/away")
    with pytest.raises(Exception, match="2024-01-05"):
        run(3)
    os.rename(f"{root}/r/away", f"{root}/r/2024-01-05_2024-01-06.csv")
    assert run(3) == ["1", "2", "3", "4"]
    assert run(3) == ["1", "2", "3", "4"]
