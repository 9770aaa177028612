"""Mixing sources to target weights by balanced sampling (the cube method).

Every document is taken ``target / size`` times its source's share: whole copies first, then at
most one more copy with the remaining probability.  The cube method turns these probabilities
into yes or no while holding two totals of each source, words and documents: it moves the
probabilities of three documents at a time along the one direction that leaves both totals as
they are, until one of the three is settled.  Blocks of a source do this in parallel; the two
documents each block cannot settle meet again in the next pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.staging import read_documents, saved

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and the most copies of one document.
SHARE = 1.5
MOST_COPIES = 2
#: Documents whose yes or no is settled by trying all ways, at the very end.
LANDING = 12
#: Documents that one task settles together.
BLOCK = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_hash() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """Per source: its words and its target, from one row (source, source_size) per source.

    Targets are proportional to the weights but never above ``most`` times the source's words;
    what a full source leaves over goes to the others by weight.  Sorted by how early a source
    fills up, the water level follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy("_fills_at", F.col("source").isNull(), "source")
    full_before = F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_most", F.col("source_size") * F.lit(float(most)))
        .withColumn("_fills_at", F.col("_most") / F.col("_weight"))
        .withColumn("_level", (F.sum("source_size").over(everything) * F.lit(share) - full_before) / open_weight)
        .withColumn("_place", F.row_number().over(filling))
        .withColumn("_water", F.min(F.when(F.col("_level") <= F.col("_fills_at"), F.struct("_place", "_level"))).over(everything)["_level"])
        .withColumn("target", F.least("_most", F.coalesce(F.col("_water") * F.col("_weight"), F.col("_most"))))
        .select("source", "source_size", "target")
    )


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Yes or no for a few documents: of all ways, the one closest to their expected words and number."""
    ways = (np.arange(1 << len(size))[:, None] >> np.arange(len(size))) & 1
    words, rows = np.abs((ways - chance) @ size), np.abs((ways - chance).sum(axis=1))
    return ways[(words + 0.02 * size.mean() * rows).argmin()].astype(float)


def settle(size: np.ndarray, chance: np.ndarray, rng: np.random.Generator, landing: int) -> np.ndarray:
    """Move the probabilities to 0 or 1, keeping their sum and their sum weighted by size.

    With ``landing`` 0, up to two stay open.  Else they are settled together with the last
    ``landing`` documents.
    """
    p, sizes, draws = chance.tolist(), size.tolist(), iter(rng.random(len(chance) + 1).tolist())
    flying = np.flatnonzero((chance > 0) & (chance < 1)).tolist()
    held = flying[max(0, len(flying) - landing) :] if landing else []
    open_rows: list[int] = []
    for i in flying[: len(flying) - len(held)]:
        open_rows.append(i)
        if len(open_rows) < 3:
            continue
        a, b, c = (sizes[j] for j in open_rows)
        way = [b - c, c - a, a - b] if a != b or b != c else [1.0, -1.0, 0.0]
        up = min((1 - p[j]) / u if u > 0 else p[j] / -u for j, u in zip(open_rows, way) if u)
        down = min(p[j] / u if u > 0 else (1 - p[j]) / -u for j, u in zip(open_rows, way) if u)
        step = up if next(draws) * (up + down) < down else -down
        for j, u in zip(open_rows, way):
            moved = p[j] + step * u
            p[j] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        open_rows = [j for j in open_rows if 0 < p[j] < 1]
    p = np.array(p)
    if rest := (open_rows + held if landing else []):
        p[rest] = land(size[rest], p[rest])
    return p


def balanced_copies(rows: DataFrame, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """Replace ``chance`` by 0 or 1 per row, balanced within each ``source``.

    ``rows`` has source, size, chance and ``_draw`` (a hash that orders rows and seeds the draws).
    """

    def one_pass(last: bool):
        def settle_block(block_rows: pd.DataFrame) -> pd.DataFrame:
            block_rows = block_rows.sort_values(["_draw", "size"])
            rng = np.random.default_rng([seed, len(block_rows), int(block_rows["_draw"].iloc[0]) & (2**63 - 1)])
            return block_rows.assign(chance=settle(block_rows["size"].to_numpy(float), block_rows["chance"].to_numpy(), rng, LANDING if last else 0))
        return settle_block

    done, still = None, rows
    while True:
        counts = still.where("chance > 0 and chance < 1").groupBy("source").agg(F.count("*").alias("_open"))
        most = counts.agg(F.max("_open")).first()[0] or 0
        last = most <= block
        blocks = max(1, -(-most // block))
        dealt = still.withColumn("_block", F.pmod(F.xxhash64("_draw", F.lit(blocks)), F.lit(blocks)))
        passed = saved(dealt.groupBy("source", "_block").applyInPandas(one_pass(last), dealt.schema).drop("_block"), "mix")
        if last:
            return passed if done is None else done.unionByName(passed)
        settled = passed.where("chance <= 0 or chance >= 1")
        done = settled if done is None else done.unionByName(settled)
        still = passed.where("chance > 0 and chance < 1")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken, row_hash.

    ``size`` counts words (null text: 0), ``taken`` is ``size * copies``.  A null source is a
    source of its own, last in the order of names.  Repeated rows are documents of their own,
    other columns are ignored, an empty table gives an empty result, and reruns agree.
    """
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_hash().alias("_draw")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    targets = targets.withColumnRenamed("source", "_source")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("_whole", F.floor(times + 1e-12).cast("long"))
        .withColumn("chance", F.greatest(times - F.col("_whole"), F.lit(0.0)))
    )
    copies = (F.col("_whole") + F.col("chance")).cast("long")
    taken = F.col("size") * copies
    return balanced_copies(wanted, seed).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), taken.alias("taken"), F.col("_draw").alias("row_hash"),
    )


def apply_mix(docs: DataFrame, **how) -> DataFrame:
    """``docs`` as the mix takes them: each row not at all, once or more often, with all its columns."""
    copies = mix_sources(docs, **how).groupBy("row_hash").agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    rows = docs.select(F.struct("*").alias("row"), row_hash().alias("row_hash")).dropDuplicates(["row_hash"]).join(copies, "row_hash")
    return rows.select(F.explode(F.array_repeat("row", F.col("_copies"))).alias("row")).select("row.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents: per document its size, its source's size and target, and the words taken."""
    return mix_sources(read_documents(spark, root)).select("doc_id", "size", "source_size", F.col("target").cast("double"), "taken", "source", "copies")
