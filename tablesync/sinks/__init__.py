"""Writers: extracts, full refreshes, appends, shard replacement and publishing.

Plain Parquet has no transactions, so a table that a job reads and rewrites is published by
writing the new version to a fresh location and then pointing the catalog table at it.  A failed
write leaves the published version untouched, and success is recorded only after the swap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_extract(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = True) -> str:
    """Write a gzip-compressed extract: CSV with a header line, or JSON lines.

    Fields holding commas, quotes or newlines are quoted, quotes doubled.  ``single_file`` makes
    one file, as the loader expects; the upstream plan still runs in parallel and only the final
    write is one task.  Returns the folder written.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("overwrite").option("compression", "gzip")
    if fmt == "csv":
        (writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unknown extract format: {fmt}")
    return path


def read_extract(spark: SparkSession, path: str, schema: str, fmt: str = "csv") -> DataFrame:
    """Read an extract written by ``write_extract`` back with declared column types."""
    if fmt == "csv":
        return (spark.read.schema(schema).option("header", True).option("escape", '"')
                .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST").csv(path))
    return spark.read.schema(schema).json(path)


def replace_table(df: DataFrame, path: str) -> str:
    """Full refresh: replace the table at ``path`` wholesale."""
    df.write.mode("overwrite").parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Append, creating the table when it does not exist yet."""
    df.write.mode("append").parquet(path)
    return path


def replace_days(df: DataFrame, path: str, day_col: str) -> str:
    """Replace the shards (partitions of ``day_col``) that ``df`` covers, leaving other days.

    Rows are rebalanced by day before the write, so each shard is written by few tasks while
    adaptive execution splits a day that holds a large share of the rows over several tasks.
    A day with no rows in ``df`` is left as it was: a rerun that must empty a day passes its
    rows through ``publish_table`` instead.
    """
    writer = df.hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(day_col).parquet(path)
    return path


def load_days(df: DataFrame, path: str, day_col: str) -> DataFrame:
    """``replace_days``, then the whole sharded table; also when no day has rows yet."""
    return df.sparkSession.read.schema(df.schema).parquet(replace_days(df, path, day_col))


def read_days(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a day-sharded table, with its shard column."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def publish_table(df: DataFrame, table: str, root: str, partition_by: Sequence[str] = ()) -> str:
    """Stage ``df`` in a fresh location below ``root``, then swap the catalog table ``table`` to it.

    ``df`` may read the table's current version: that version is never overwritten.  Returns the
    new location.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    if spark.catalog.tableExists(table):
        if partition_by:
            spark.sql(f"DROP TABLE {table}")
            _create(spark, table, location, df, partition_by)
        else:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        _create(spark, table, location, df, partition_by)
    return location


def _create(spark: SparkSession, table: str, location: str, df: DataFrame, partition_by: Sequence[str]) -> None:
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet{parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")


def table_name(prefix: str) -> str:
    """A catalog table name unique to one run."""
    return f"ts_{prefix}_{uuid.uuid4().hex[:10]}"


__all__ = [
    "append_table", "load_days", "publish_table", "read_days", "read_extract", "replace_days",
    "replace_table", "table_name", "write_extract",
]
