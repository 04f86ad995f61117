"""Refreshing stored rows, comparing areas, and per-file cleaning outcomes, on made-up tables."""

from __future__ import annotations

import pytest

from inspectra import jobs
from inspectra.operators import cleaning, runs
from inspectra.plans.areas import area_strictness
from inspectra.schema import FEED_COLUMNS, FEED_SCHEMA
from inspectra.session import new_work_dir
from inspectra.sources import catalog

NOW = "2026-01-02T06:00:00Z"


def feed(spark, rows):
    """Made-up feed rows from dictionaries; ``_seq`` counts up."""
    return spark.createDataFrame([tuple({"_seq": i, "_file": "a.csv", **r}.get(f.name) for f in FEED_SCHEMA) for i, r in enumerate(rows)], FEED_SCHEMA)


def test_an_area_that_differs_only_in_its_mix_is_not_strict(spark):
    places = spark.createDataFrame([("1", " Queens", "N1", "Pizza"), ("2", "Bronx", None, "pizza "), ("3", "Bronx", "N2", None)],
                                   "camis string, boro string, nta string, cuisine_description string")
    visits = spark.createDataFrame([("1", "First", 10), ("1", "first", 20), ("2", "First", 15), ("3", "Again", 40), ("3", "Again", None)],
                                   "camis string, inspection_type string, score int")
    got = {(r["level"], r["area"]): (r["visits"], round(r["strictness"], 9)) for r in area_strictness(visits, places).collect()}
    assert got == {("borough", "Queens"): (2, 1), ("borough", "Bronx"): (2, 1), ("neighbourhood", "N1"): (2, 1), ("neighbourhood", "N2"): (1, 1)}


def test_outcome_of_every_file(spark, sf001):
    table = jobs.Tables(spark, sf001)
    rows = table.inspection_feed
    got = {r["name"]: r for r in jobs.cleaning_outcome_per_file(spark, sf001).collect()}
    counts, before = {}, rows
    index = cleaning.CLEANING_STEPS.index(cleaning.validate_types)
    for name, stop in (("rows_in", 0), ("typed", index + 1), ("keyed", index + 2), ("rows_out", index + 3)):
        after = cleaning.clean_pipeline(before, cleaning.CLEANING_STEPS[:stop])
        counts[name] = {r["_file"]: r["count"] for r in after.groupBy("_file").count().collect()}
    assert {n for n, r in got.items() if r["status"] == "success"} == set(counts["rows_in"])
    for name, r in got.items():
        into, typed, keyed, out = (counts[c].get(name, 0) for c in ("rows_in", "typed", "keyed", "rows_out"))
        assert (r["rows_in"], r["dropped_type"], r["dropped_key"], r["dropped_duplicate"], r["rows_out"]) == (into, into - typed, typed - keyed, keyed - out, out)
        assert (r["error"] is None) == (r["status"] == "success")


def test_clean_files_hold_only_good_rows(spark):
    from inspectra.sources.csv_files import read_window_csv

    root = f"{new_work_dir(spark, 'outcome')}/clean"
    rows = feed(spark, [{"camis": "1", "dba": "a"}, {"camis": "1", "dba": "A"}, {"camis": "x", "dba": "b"}, {"camis": "2"}])
    report = runs.clean_every_file(rows, spark.createDataFrame([("a.csv",), ("empty.csv",)], "name string"), root)
    assert sorted(tuple(r)[1:7] for r in report.collect()) == [("failed", 0, 0, 0, 0, 0), ("success", 4, 1, 1, 1, 1)]
    assert [(r["_file"], r["dba"]) for r in read_window_csv(spark, root).select("_file", *FEED_COLUMNS).collect()] == [("a.csv", "A")]


def test_files_that_are_not_pending_are_never_opened(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "new.csv").write_text("camis,dba\n1,a\n")
    (tmp_path / "raw" / "done.csv").write_text("camis,dba\n2,b\n")
    (tmp_path / "raw" / ".done.csv.crc").write_bytes(b"crc\0\0\0\2\0" + b"\0" * 4)  # a wrong checksum: reading the file fails
    pending = spark.createDataFrame([("new.csv",)], "name string")
    report = runs.clean_raw_files(spark, str(tmp_path / "raw"), str(tmp_path / "clean"), pending)
    assert [(r["file"], r["status"], r["rows"]) for r in report.collect()] == [("new.csv", "ok", 1)]
    with pytest.raises(Exception, match="(?i)checksum"):
        runs.clean_raw_files(spark, str(tmp_path / "raw"), str(tmp_path / "clean-all"))
    nothing = runs.clean_raw_files(spark, str(tmp_path / "raw"), str(tmp_path / "clean-none"), pending.where("false"))
    assert nothing.count() == 0
