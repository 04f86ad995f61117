"""The command-line entry point lists jobs and runs one."""

from __future__ import annotations

from inspectra import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "score_by_borough" in names and "streaming_feed_dedup" in names and len(names) >= 70


def test_runs_a_job_and_writes_it(spark, sf0001, tmp_path):
    out = tmp_path / "result"
    assert cli.main(["score_by_borough", sf0001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == cli.jobs.score_by_borough(spark, sf0001).count()
