"""Run one job from the command line.

    python -m inspectra <job> <base> [--out PATH] [--format parquet|csv|json] [--show N]

``<job>`` is a function of ``inspectra.jobs`` (``python -m inspectra --list``
names them) and ``<base>`` the folder of stored tables.  With ``--out`` the
result is written there (the folder must not exist yet); otherwise the first
rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from inspectra import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m inspectra", description="Run one inspectra job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.base:
        parser.error(f"unknown job {args.job!r} or missing base folder")
    spark = SparkSession.builder.appName(f"inspectra-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.base)
    if args.out:
        df.write.mode("errorifexists").format(args.format).option("header", "true").save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
