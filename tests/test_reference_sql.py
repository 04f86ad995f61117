"""Every job that has a reference SQL file beside its code matches DuckDB on the same tables.

The SQL states what the job returns in plain relational terms; the Spark
job is the scalable implementation.  Both run over the sf0.01 tables and
over the small odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_same, duck

import inspectra
from inspectra import jobs

PKG = Path(inspectra.__file__).parent
SQL_FILES = sorted(PKG.rglob("*.sql"))


def _cases():
    for p in SQL_FILES:
        if hasattr(jobs, p.stem):
            yield pytest.param(p, id=p.stem)


@pytest.mark.parametrize("sql_path", list(_cases()))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, sql_path):
    base = request.getfixturevalue(which)
    con = duck(base)
    df = getattr(jobs, sql_path.stem)(spark, base)
    assert_same(df, con, sql_path.read_text())


def test_every_reference_sql_names_a_job():
    assert SQL_FILES
    assert [p.stem for p in SQL_FILES if not hasattr(jobs, p.stem)] == []
