"""Intermediate tables that survive the loss of an executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablesync.session import checkpoint_root


#: Folders that this run has written and not removed.
written: list[str] = []


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage and keeps later steps from computing ``df`` again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    written.append(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_saved(spark: SparkSession, paths: list[str]) -> None:
    """Remove tables that ``saved`` has written in this run; nothing may read them any more."""
    for path in [p for p in paths if p in written]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        written.remove(path)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")
