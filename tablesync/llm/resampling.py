"""Draw documents by how much they resemble a target collection.

Both collections are counted as bags of word runs dealt into a fixed number of buckets by their
CRC-32.  A document's weight is the mean, over its runs, of the log ratio of the target's share of
the run's bucket to the collection's own.  Weight plus Gumbel noise ranks the documents: the first
``k`` are a draw of ``k`` without replacement in which each document's chance grows with its weight.

The ranks come from a parallel sort by regular sampling.  Each partition is sorted where it lies;
every so-manieth row of these runs is a sample, and regular samples of all samples split the order
into segments.  Rows go to their segment, are sorted there, and start at the number of rows in the
segments before.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.shingles import slices
from tablesync.llm.staging import read_documents, saved

BUCKETS = 10_000
#: A feature is a run of up to so many words.
WORDS = 2
#: Weights and scores are whole thousandths.
UNIT = 1000
#: Bytes of a word that all words of a batch take together; the rest of a longer one is hashed on its own.
LONG = 64

_BYTES = np.arange(256)
#: Every byte with the letters A to Z made small, and whether it belongs to a word.
SMALL = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))


def crc_table() -> np.ndarray:
    """What each byte does to a CRC-32: eight steps of division by the polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC = crc_table()


def extend(state: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 states (inverted checksums) after the bytes from ``start`` to ``end`` of ``data``."""
    order = np.argsort(start - end, kind="stable")
    at, size, out = start[order], (end - start)[order], state[order]
    longer = np.searchsorted(-size, -np.arange(LONG + 1), side="left")  # how many words have more than k bytes
    for k in range(LONG):
        n = longer[k]
        if n == 0:
            break
        out[:n] = CRC[(out[:n] ^ data[at[:n] + k]) & np.uint32(255)] ^ (out[:n] >> np.uint32(8))
    for i in range(longer[LONG]):
        out[i] = ~np.uint32(zlib.crc32(data[at[i] + LONG : at[i] + size[i]].tobytes(), int(~out[i])))
    back = np.empty_like(out)
    back[order] = out
    return back


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, then the text and the bucket of each run of up to ``WORDS`` words."""
    plain = [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]
    data = SMALL[np.frombuffer(b" ".join([b"", *plain, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff(IN_WORD[data])) + 1
    start, end = edges[::2], edges[1::2]
    row = np.searchsorted(np.cumsum([len(x) + 1 for x in plain]), start)
    state = extend(np.full(len(start), ~np.uint32(0)), data, start, end)
    rows, states = [row], [state]
    for more in range(1, WORDS):
        whole = np.flatnonzero(row[more:] == row[:-more]) if len(row) > more else np.zeros(0, int)
        spaced = np.zeros(len(row), np.uint32)
        spaced[whole] = CRC[(state[whole] ^ np.uint32(32)) & np.uint32(255)] ^ (state[whole] >> np.uint32(8))
        state = spaced
        state[whole] = extend(spaced[whole], data, start[whole + more], end[whole + more])
        rows.append(row[whole])
        states.append(state[whole])
    return np.bincount(row, minlength=len(plain)), np.concatenate(rows), (~np.concatenate(states) % np.uint32(buckets)).astype(np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each bucket; each task sends one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(features(part.column("text"), buckets)[2], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    counted = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for r in counted.collect():  # one row per bucket
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of the target's share of each bucket to the collection's own, one count added everywhere."""
    own_size, target_size = float(own.sum() + len(own)), float(target.sum() + len(target))
    return np.array([math.floor(UNIT * math.log((t + 1.0) * own_size / ((s + 1.0) * target_size))) for s, t in zip(own.tolist(), target.tolist())])


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, row, bucket = features(part.column("text"), len(gains))
                n, ends = np.bincount(row, minlength=len(part)), np.bincount(row, gains[bucket], len(part)).astype(np.int64)
                columns = [part.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in (n_words, n, ends // np.maximum(n, 1)))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def sort_ranks(rows: DataFrame) -> DataFrame:
    """Add ``rank``: 1, 2, 3, ... by falling ``score``, then rising ``doc_id`` (both long; a null doc_id is first).

    ``rows`` is read four times, so it should be a written table.  For n rows the Spark driver gets
    about 4 * sqrt(n) samples and sqrt(n) / 16 segment sizes.
    """
    keyed = rows.withColumn("_id", F.coalesce("doc_id", F.lit(-(2**63))))
    every = max(1, math.isqrt(rows.count()) // 4)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # within its partition
    runs = keyed.select("score", "_id").sortWithinPartitions(F.desc("score"), "_id").withColumn("_place", place)
    samples = sorted((-r["score"], r["_id"]) for r in runs.where(F.col("_place") % every == every // 2).collect())
    splits = np.array(samples[64::64], np.int64).reshape(-1, 2)

    @F.pandas_udf("long")
    def segment(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        low, doc_id = np.concatenate([splits[:, 0], -score]), np.concatenate([splits[:, 1], doc_id])
        order = np.lexsort((doc_id, low))  # merges rows and splits; an equal row comes after its split
        before = np.empty(len(order), np.int64)
        before[order] = np.cumsum(order < len(splits))
        return pd.Series(before[len(splits) :])

    dealt = keyed.withColumn("_segment", segment("score", "_id"))
    sizes = sorted((r["_segment"], r["count"]) for r in dealt.groupBy("_segment").count().collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    first = rows.sparkSession.createDataFrame([(s, k) for (s, _), k in zip(sizes, starts)], "_segment long, _first long")
    within = F.row_number().over(Window.partitionBy("_segment").orderBy(F.desc("score"), "_id"))
    return dealt.withColumn("_within", within).join(F.broadcast(first), "_segment").select(*rows.columns, (F.col("_first") + F.col("_within")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, by their likeness to ``target``.

    Returns doc_id, n_features, weight, score and rank, one row per input row; ``rank`` is null for
    what is not drawn.  Noise depends on ``seed`` and doc_id alone, so reruns draw the same, and a null
    doc_id has the noise of an empty name.  Null texts have no words and weigh 0; texts of any length count whole, also
    in an empty ``target``.  Equal scores go by doc_id; rows equal in both are interchangeable.  Other
    columns are neither read nor returned, whatever their names.  An empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-UNIT * F.log(-F.log(chance)))
    scored = saved(weigh(docs, gains).withColumn("score", F.col("weight") + noise), "scored")
    long_enough = scored.where(F.col("n_words") >= least_words)
    drawn = long_enough.count() * percent // 100
    ranked = sort_ranks(long_enough).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of all documents, drawn by how much they read like the benchmark's questions."""
    return resample(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
