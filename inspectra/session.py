"""Session helpers: the shared working folder for jobs that write files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting that deletes the shuffle files of a query as soon as it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach.
    Only when it is unset (a local session, as in tests) is a fresh local
    folder created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="inspectra-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, partitions: int | None = None) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later jobs start from the files, so losing an executor costs no more than
    the tasks it was running, and the shuffle files of the write, which nothing
    needs any more, are deleted at its end.  ``partitions`` is the number of tasks
    after each shuffle of the write, if not the session's.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, label)
    wanted = {_CLEANUP: "true"} | ({_PARTITIONS: str(partitions)} if partitions else {})
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)
