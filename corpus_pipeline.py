"""From raw documents to packed training sequences, one written table per stage.

Toxic documents go, one document of each near-duplicate class stays, passages that other documents
hold go, sources are mixed to their target weights, and what is left is packed into sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm import mixing, neardup, packing, passages, toxicity
from tablesync.llm.staging import read_documents, remove_saved, saved, written

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Tables that the latest stage wrote on its way to its result.
on_the_way: list[str] = []
#: Texts can be long, so that Spark's usual 10,000 rows at once would take much of an executor's memory.
ROWS_AT_ONCE = 1000


def stage(work: Stage) -> Stage:
    """A stage starts when the result of the one before is written, so what that one wrote on its way goes.

    The session keeps handing ``ROWS_AT_ONCE`` rows at a time to Python.
    """

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_saved(spark, on_the_way)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)
        known = set(written)
        try:
            return work(spark, docs, sf_dir)
        finally:
            on_the_way[:] = [path for path in written if path not in known]

    return run_stage


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half; the scores are learned from the labels in ``sf_dir``."""
    model = toxicity.fit_toxicity(toxicity.labelled_documents(read_documents(spark, sf_dir), spark, sf_dir))
    return model.score(docs.select(F.struct("*").alias("row"), "text")).where("score < 0.5").select("row.*")


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class, that with the smallest doc_id; repeated rows count once."""
    unnamed = F.pmod(F.xxhash64("text"), F.lit(2**61)) + 2**62  # stands in for a null doc_id
    keyed = docs.select(F.struct("*").alias("row"), "text", F.coalesce("doc_id", unnamed).alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    first = neardup.near_duplicate_classes(keyed).select(F.col("class_id").alias("doc_id")).distinct()
    return keyed.drop("text").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")


@stage
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one holds."""
    return passages.remove_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@stage
def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    return mixing.apply_mix(docs)


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order on the documents in ``sf_dir``; each stage's result is written and read again."""
    docs, before = read_documents(spark, sf_dir), []
    for name, work in STAGES:
        docs = saved(work(spark, docs, sf_dir), name)
        remove_saved(spark, before)
        before = [written[-1]]
    return docs
