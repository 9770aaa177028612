"""Structured Streaming forms of the loads: extracts arrive as files in a landing folder.

Each stream reads its landing folder with the declared schema, oldest file first, and applies
every micro-batch with ``foreachBatch``.  Batch functions are idempotent, so a micro-batch that
is replayed after a failure leaves the same table:

* shard sinks write each batch into its own (shard, batch) partitions with dynamic overwrite;
* table sinks log each batch with what it wrote, and skip a batch that is in the log.

A batch that carries several nights applies them in ascending order, so the result does not
depend on how the files were grouped into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.operators.loads import BAD, Appended, KeyedUpsert, TailFromDelta, load_pending
from tablesync.sinks.lasting import LastingTable

LOAD = "_load"
#: Epoch seconds of a night have fewer bits than this.
NIGHT_BITS = 34
BATCH_COL = "_batch"


def landing_stream(spark: SparkSession, landing: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of Parquet files with a declared schema, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(landing))


def _start(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def stream_shards(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], sink: str, shard_col: str,
                  checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Transform each micro-batch and write it to the shard of its ``shard_col``.

    Each batch owns the (shard, batch) partitions it writes, and a replayed batch overwrites
    them with the same rows, so the table holds every input row exactly once.  A check over a
    whole shard, such as an error budget, belongs after ``read_shards``: a batch sees only its part.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(shard_col, BATCH_COL).parquet(sink)

    return _start(stream, write, checkpoint, name)


def read_shards(spark: SparkSession, sink: str) -> DataFrame:
    """The table written by ``stream_shards``, without its batch column."""
    return spark.read.parquet(sink).drop(BATCH_COL)


def stream_loads(stream: DataFrame, target: LastingTable, strategy: KeyedUpsert | Appended | TailFromDelta, checkpoint: str,
                 night: str = "extracted_at", prepare: Callable[[DataFrame], DataFrame] | None = None, name: str | None = None) -> StreamingQuery:
    """Apply each micro-batch to a lasting table, its nights in ascending order.

    ``target`` has a column ``_load``, the number of a batch and night; ``prepare`` turns a batch (with ``_load``)
    into rows of the target.  A batch rewrites only the parts of the table that it changes, and all of it
    is logged at once, so one that is replayed after a failure finds its loads in the log and changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(LOAD, F.lit(batch_id << NIGHT_BITS) + F.coalesce(F.col(night), F.lit(0)))
        rows = prepare(rows) if prepare else rows
        load_pending(target, rows.select(*target.schema.names, F.lit(False).alias(BAD)), strategy, night=LOAD)

    return _start(stream, write, checkpoint, name)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` stream to consume everything, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
