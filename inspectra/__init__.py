"""inspectra: restaurant-inspection analytics on Apache Spark.

The package ingests paged API responses and per-window CSV batches,
cleans them with composable DataFrame steps, normalises them into
establishment, visit, violation and citation tables with repeatable
insert-if-absent loads, and answers dashboard and analytical queries.

Every operator is a plain function from DataFrames to a DataFrame, so
Catalyst sees one declarative plan and can prune, push down and pick
join strategies itself.  ``inspectra.jobs`` wraps each operator as a
job of ``(spark, base)`` that reads the stored tables under ``base``.
"""

__all__ = ["schema", "tables"]
