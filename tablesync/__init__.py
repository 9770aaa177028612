"""tablesync: keep analytics tables in step with changing source data, on Spark.

The package is a set of plain functions over DataFrames:

* ``sources``    readers for tables, extracts, report files and document dumps
* ``functions``  column expressions: JSON clean-up, typed conversion, local times
* ``operators``  filters, joins, merge strategies, quality checks and audit aggregates
* ``sinks``      writers: extracts, full refresh, append, shard replacement, publishing
* ``plans``      the dataset jobs, each a function of ``(spark, root)``
* ``streaming``  Structured Streaming forms of the upserts and shard loads
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
