"""Dealing documents into shards on a consistent-hash ring with bounded loads.

Each shard owns many points (virtual nodes) on a ring of hash values; a document belongs to the
first point at or after its own hash.  No shard may hold more than its even share of rows: what
overflows a full shard continues clockwise to the next shard with room.  How many rows of each
arc of the ring go where follows from the rows per arc alone, a table whose size depends on the
ring and not on the documents.
"""

from __future__ import annotations

import bisect
import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.numbering import numbered
from tablesync.llm.staging import read_documents, saved

SHARDS = 16
#: Points of each shard on the ring.
POINTS = 64
RING = 2**32


def ring_points(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(place on the ring, shard), in ring order; a shard's points do not depend on the others."""
    place = lambda s, k: int.from_bytes(hashlib.blake2b(f"{s}/{k}".encode(), digest_size=4).digest(), "big")
    return sorted((place(s, k), s) for s in range(shards) for k in range(points))


def spread_overflow(rows_of_arc: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(arc, first rank, end rank, shard, first slot): where the rows of each arc go.

    Each shard has room for the even share, the first shards for one row more where the division
    leaves a remainder.  Arcs fill their own shard first, then overflow moves clockwise.
    """
    total = sum(rows_of_arc.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, out, over = [0] * shards, [], []

    def put(arc: int, first: int, count: int, shard: int) -> int:
        n = min(count, room[shard] - used[shard])
        if n:
            out.append((arc, first, first + n, shard, used[shard]))
            used[shard] += n
        return n

    for arc, count in sorted(rows_of_arc.items()):
        n = put(arc, 0, count, owners[arc])
        if n < count:
            over.append((arc, n, count))
    for arc, first, count in over:
        step = arc
        while first < count:
            step = (step + 1) % len(owners)
            first += put(arc, first, count - first, owners[step])
    return out


def shard_rows(docs: DataFrame, key: str = "doc_id", shards: int = SHARDS, points: int = POINTS) -> DataFrame:
    """Add ``shard`` and ``slot`` (0, 1, ... within the shard); row counts differ by one at most.

    A null key has a place on the ring like any other value.  Rows with equal keys start from the
    same place.  An empty table gives an empty result.
    """
    ring = ring_points(shards, points)
    places, owners = [p for p, _ in ring], [s for _, s in ring]

    @F.pandas_udf("int")
    def arc_of(place: pd.Series) -> pd.Series:
        return pd.Series([bisect.bisect_left(places, p) % len(places) for p in place])

    placed = docs.withColumn("_arc", arc_of(F.pmod(F.xxhash64(key), F.lit(RING))))
    placed = saved(placed, "ring")
    counts = {r["_arc"]: r["count"] for r in placed.groupBy("_arc").count().collect()}  # one row per ring point at most
    plan = docs.sparkSession.createDataFrame(
        spread_overflow(counts, owners, shards), "_of int, _first long, _end long, shard int, _slot long",
    )
    ranked = numbered(placed, ["_arc"], docs.columns, "_rank", parts=8)
    here = (F.col("_arc") == F.col("_of")) & (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_end"))
    return (
        ranked.join(F.broadcast(plan), here)  # a few rows for each ring point
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
        .select(*docs.columns, "shard", "slot")
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards whose row counts are at most one apart."""
    docs = read_documents(spark, root)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return shard_rows(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
