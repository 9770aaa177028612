"""Readers for landed tables, relational sources and document dumps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync import schemas
from tablesync.operators.filters import changed_since


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """A landed Parquet table, read with its declared schema (never inferred)."""
    ddl = schema or schemas.TABLES.get(name)
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(table_path(root, name))


def read_collection(spark: SparkSession, root: str, collection: str) -> DataFrame:
    """The landed documents of one collection: ``extracted_at`` and the raw ``doc`` text."""
    docs = read_table(spark, root, "landed_docs")
    return docs.where(F.col("collection") == F.lit(collection)).select("extracted_at", "doc")


def scan_jdbc(spark: SparkSession, url: str, table: str, split_by: str | None = None,
              bounds: tuple[int, int] | None = None, partitions: int = 8,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """A whole relational table, read in parallel ranges of ``split_by`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_by and bounds:
        reader = (reader.option("partitionColumn", split_by).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", partitions))
    return reader.load()


def scan_jdbc_changes(spark: SparkSession, url: str, table: str, marks: int | Mapping[str, int],
                      time_cols: Sequence[str] = ("createdat", "updatedat"),
                      columns: Sequence[str] | None = None, **kwargs) -> DataFrame:
    """Changed rows only, filtered at the source: the ``OR`` of mark comparisons is pushed into
    the JDBC query, as is the optional fixed column list."""
    df = scan_jdbc(spark, url, table, **kwargs)
    df = changed_since(df, marks, list(time_cols))
    return df.select(*columns) if columns else df
