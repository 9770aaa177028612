"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

A bounded sample is clustered into lists of near equal size.  Every vector goes to the list of its
closest centroid, and near a boundary also to the lists next to it.  A query searches a graph of
the centroids in memory and reads the lists whose distance is within a ratio of the closest; if
these hold too few vectors, it reads more of the closest lists until it has enough or has read all.
Large lists and large sets of queries are split, and each part hands on its best few.

Inner products become distances by one more dimension, which lifts every vector to the same norm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.staging import saved

NEIGHBOURS = 20
#: The clusters are fitted on so many vectors at most; all vectors are then indexed.
SAMPLE = 20_000
#: Vectors per list aimed at, and the most lists.
LIST_SIZE, MOST_LISTS = 500, 1_000
#: A vector is copied to lists within this ratio of its closest one, and to so many at most.
COPY_WITHIN, COPIES = 1.1, 3
#: A query reads all lists within this ratio of its closest one.
READ_WITHIN = 1.12
#: A query that found too few reads so many lists, and so many times more each time again.
MORE = 8
#: Vectors or queries that meet in one task.
PART = 8_192


@dataclass
class Centroids:
    """Cluster centres and, for each, the centres it is linked to."""

    points: np.ndarray
    links: np.ndarray

    def distances(self, x: np.ndarray, at: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.linalg.norm(x[at[0]] - self.points[at[1]], axis=1)

    def within(self, x: np.ndarray, ratio: float, least: int = 4) -> np.ndarray:
        """Distances to the centroids within ``ratio`` of the closest (rows of x by centroids, else infinite).

        Walks the graph from one centroid, always on from those that are close enough or among the
        ``least`` closest so far.
        """
        n = len(self.points)
        far, left = np.full((len(x), n), np.inf), np.ones((len(x), n), bool)
        reached = np.zeros((len(x), n), bool)
        reached[:, 0] = True
        while (new := np.nonzero(reached & np.isinf(far)))[0].size:
            far[new] = self.distances(x, new)
            edge = np.partition(far, min(least, n) - 1, axis=1)[:, min(least, n) - 1]
            go = left & (far <= np.maximum(edge, far.min(axis=1) * ratio)[:, None]) & np.isfinite(far)
            left &= ~go
            rows, nodes = np.nonzero(go)
            reached[rows[:, None], self.links[nodes]] = True
        return np.where(far <= far.min(axis=1, keepdims=True) * ratio + 1e-12, far, np.inf)


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 12, links: int = 12) -> Centroids:
    """Balanced k-means: a list that is larger than its share looks farther away."""
    rng = np.random.default_rng(0)
    points = sample[rng.choice(len(sample), lists, replace=False)]
    size, unit = np.full(lists, len(sample) / lists), sample.var(axis=0).sum() / 4
    for _ in range(rounds):
        away = (points**2).sum(axis=1) - 2 * sample @ points.T + unit * (size * lists / len(sample) - 1).clip(0, 4) / 4
        closest = away.argmin(axis=1)
        size = 0.5 * size + 0.5 * np.bincount(closest, minlength=lists)
        total = np.zeros_like(points)
        np.add.at(total, closest, sample)
        held = np.bincount(closest, minlength=lists)
        points = np.where(held[:, None] > 0, total / np.maximum(held, 1)[:, None], points)
    apart = np.linalg.norm(points[:, None] - points[None], axis=2) if lists <= 256 else np.sqrt(np.maximum(0, (points**2).sum(1)[:, None] + (points**2).sum(1) - 2 * points @ points.T))
    near = apart.argsort(axis=1)[:, : links + 1]
    ring = (np.arange(lists) + 1) % lists  # one long way through all, so that each can be reached
    return Centroids(points, np.column_stack([near, ring]))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def assign(rows: DataFrame, centroids: Centroids, top: float, query: bool, least: int = 1) -> DataFrame:
    """One row (id, vector, list) for each list that a vector lies in, or that a query reads.

    With ``least`` over 1 a query reads so many of the closest lists.
    """
    width = centroids.points.shape[1] - 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1024):
                batch = whole.slice(at, 1024)
                x = matrix(batch.column("vector"), width)
                norm = np.linalg.norm(x, axis=1)
                lifted = np.column_stack([x * (top / norm)[:, None], np.zeros(len(x))] if query else [x, np.sqrt(np.maximum(0, top**2 - norm**2))])
                if least > 1:
                    far = np.stack([np.linalg.norm(centroids.points - q, axis=1) for q in lifted])
                    far[far > np.partition(far, least - 1, axis=1)[:, least - 1 : least]] = np.inf
                else:
                    far = centroids.within(lifted, READ_WITHIN if query else COPY_WITHIN)
                if not query and far.shape[1] > COPIES:
                    far[far > np.partition(far, COPIES - 1, axis=1)[:, COPIES - 1 : COPIES]] = np.inf
                row, cluster = np.nonzero(np.isfinite(far))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(row)) for c in ("id", "vector")), pa.array(cluster.astype(np.int32))], names=["id", "vector", "list"])

    return rows.mapInArrow(place, "id long, vector array<double>, list int")


def split_lists(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Deal the rows of each list into parts of about ``PART``; also (list, number of parts)."""
    parts = rows.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias(f"{name}s"))  # a row for each list
    dealt = rows.join(F.broadcast(parts), "list").withColumn(name, F.pmod(F.xxhash64("id"), F.col(f"{name}s")).cast("int")).drop(f"{name}s")
    return dealt, parts


def best_in_part(neighbours: int):
    """For each query, the best vectors of one part of one list."""

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list[dict]] = []
        if len(vectors) and len(queries):
            ids, own = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
            width = len(vectors.column("vector")[0])
            x, q = matrix(vectors.column("vector"), width), matrix(queries.column("vector"), width)
            for at in range(0, len(q), 256):
                scores = q[at : at + 256] @ x.T
                scores[own[at : at + 256, None] == ids[None]] = -np.inf
                for k, score in enumerate(scores):
                    edge = np.partition(score, -neighbours)[-neighbours] if len(score) > neighbours else -np.inf
                    near = np.flatnonzero((score >= edge - 1e-9 * (1 + abs(edge) if np.isfinite(edge) else 0)) & np.isfinite(score))
                    exact = (x[near] * q[at + k]).sum(axis=1)  # equal vectors get equal scores
                    best = np.lexsort([ids[near], -exact])[:neighbours]
                    found.append([{"away": -float(exact[b]), "id": int(ids[near[b]])} for b in best])
        else:
            own = np.zeros(0, np.int64)
        kind = pa.list_(pa.struct([("away", pa.float64()), ("id", pa.int64())]))
        return pa.table({"query_id": pa.array(own, pa.int64()), "found": pa.array(found, kind)})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest vectors found for each query: query_id, rank (from 1), id, score.

    Both tables have ``id`` and ``vector``; a query does not find its own id.  Vectors that are
    null, zero, of another length than most, or hold a null or a value that is not finite take no
    part.  Equal scores are ordered by id.  Without vectors or queries the result is empty.
    """
    whole = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = lambda df: df.select(F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector")).where(
        F.forall("vector", whole) & F.exists("vector", lambda v: v != 0)
    )
    vectors, queries = usable(vectors), usable(queries)
    lengths = vectors.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)).alias("top"))
    common = lengths.orderBy(F.desc("n"), "width").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    fits = F.size("vector") == common["width"]
    vectors, queries, top = vectors.where(fits), queries.where(fits), float(np.sqrt(common["top"]))

    some = vectors.where(F.pmod(F.xxhash64("id"), F.lit(common["n"])) < SAMPLE) if common["n"] > SAMPLE else vectors
    sample = np.array([r["vector"] for r in some.orderBy("id").select("vector").collect()])  # about SAMPLE rows at most
    lifted = np.column_stack([sample, np.sqrt(np.maximum(0, top**2 - (sample**2).sum(axis=1)))])
    lists = max(1, min(MOST_LISTS, -(-common["n"] // LIST_SIZE), len(sample)))
    centroids = fit_centroids(lifted, lists)

    kept, parts = split_lists(saved(assign(vectors, centroids, top, query=False), "lists"), "part")
    each = lambda df, counts, name: df.join(F.broadcast(counts), "list").withColumn(name, F.explode(F.sequence(F.lit(0), F.col(f"{name}s") - 1))).drop(f"{name}s")
    keys = ["list", "part", "block"]

    def search(queries: DataFrame, least: int) -> DataFrame:
        asked, blocks = split_lists(saved(assign(queries, centroids, top, query=True, least=least), "asked"), "block")
        found = each(kept, blocks, "block").groupBy(*keys).cogroup(each(asked, parts, "part").groupBy(*keys)).applyInArrow(
            best_in_part(neighbours), "query_id long, found array<struct<away: double, id: long>>",
        )
        return saved(found.groupBy("query_id").agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))), 1, neighbours).alias("best")), "best")

    best, least = search(queries, 1), 1
    while least < lists:
        enough = best.where(F.size("best") >= neighbours)
        short = queries.join(enough.select(F.col("query_id").alias("id")), "id", "left_anti")
        if short.isEmpty():
            break
        least = min(lists, least * MORE)
        best = enough.unionByName(search(short, least))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.away")).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("id") % 20 == 0)).withColumnRenamed("id", "vec_id")
