"""The store as catalog tables, and parameterised read-only SQL over registered tables.

``create_tables`` declares the four store tables in the session catalog
(``CREATE TABLE IF NOT EXISTS ... USING parquet``) at a location, with the
store schemas, so SQL users can query them by name; creating them again is
harmless.  ``run_query`` registers DataFrames as temporary views and runs
one statement with named parameters (``:name``), which Spark binds as
literals, lists included; a failing statement raises.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from inspectra.schema import STORE_SCHEMAS, STORE_TABLES
from inspectra.sources.store import BATCH_COL, COMMITS, Store


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(spark: SparkSession, root: str, database: str = "default") -> list[str]:
    """Create the four store tables at ``root/<table>`` unless they exist; return the tables present."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in STORE_TABLES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(STORE_SCHEMAS[name])}) "
            f"USING parquet LOCATION '{root.rstrip('/')}/{name}'"
        )
    return sorted(t.name for t in spark.catalog.listTables(database))


def create_store_views(store: Store, database: str = "default") -> None:
    """Name the tables of a batch-committed store in the catalog.

    The views read the commit log each time they are queried, so SQL sees a load when it is committed and not before,
    and a replaced table only in its newest form.  The store must have been initialised.
    """
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    log = f"parquet.`{store.path(COMMITS)}`"
    for name in STORE_TABLES:
        # A batch without rows, never committed, gives a table its columns before its first row.
        store.spark.createDataFrame([], STORE_SCHEMAS[name]).write.mode("ignore").parquet(f"{store.path(name)}/{BATCH_COL}=none")
        columns = ", ".join(f"`{c}`" for c in STORE_SCHEMAS[name].fieldNames())
        store.spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM parquet.`{store.path(name)}` "
            f"WHERE {BATCH_COL} IN (SELECT {BATCH_COL} FROM {log}) AND {BATCH_COL} NOT IN "
            f"(SELECT explode(replaced_batches) FROM {log} WHERE replaced_table = '{name}')"
        )


def run_query(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, object] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run one statement over ``views`` (registered under their names) with named parameters."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))
