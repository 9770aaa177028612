"""Near-duplicate documents by BagMinHash.

Documents are bags of five-word shingles.  Their similarity is the weighted Jaccard index: shared
shingles over all shingles, repeats counted.  A signature keeps, for each of its places, the
earliest event of a random process that runs over the bag's weights; two signatures agree in a
place with a probability equal to the similarity.  Texts that agree on a band of places are
compared with two leaders of that band, shingle by shingle, and linked texts form a class.  Where
a band still holds several classes, its texts meet again under their rare shingles: two texts that
are similar enough must share one of those, so no link is lost.  There they first meet one central
text per shingle, and only what is still apart after that is compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.components import connected_components
from tablesync.llm.shingles import find_shingles, find_words, mix, slices
from tablesync.llm.staging import read_documents, saved

SIMILARITY = 0.8
BANDS, ROWS = 20, 4


def bags(row: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of the distinct shingles of each text, sorted."""
    key = np.sort((row.astype(np.uint64) << np.uint64(42)) | (shingle >> np.uint64(22)))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, int)
    key, count = key[first], np.diff(np.append(first, len(key)))
    return (key >> np.uint64(42)).astype(int), key & np.uint64((1 << 42) - 1), count


def bag_signatures(row: np.ndarray, item: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash signatures: texts x size numbers.

    The weights of an item are covered by blocks (0,1], (1,2], (2,4], (4,8] and so on.  Each block
    is a Poisson process in time with a rate equal to its width; every event has a random place in
    the signature and a random height within the block, and counts only below the item's weight.
    Bags that hold an item with different weights so share exactly the events below both.  Events
    later than every entry of a signature cannot change it, which ends most processes at once.
    """
    blocks = np.ceil(np.log2(weight)).astype(int) + 1
    of = np.repeat(np.arange(len(item)), blocks)
    block = np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block > 0, 2.0 ** (block - 1), 0.0)
    width = np.maximum(low, 1.0)
    below = np.minimum((weight[of] - low) / width, 1.0)
    row, state = row[of], mix(item[of] + np.uint64(0x9E3779B97F4A7C15) * (block + 1).astype(np.uint64))
    time, best = np.zeros(len(of)), np.full(texts * size, np.inf)
    while len(row):
        state = mix(state + np.uint64(0xD1B54A32D192ED03))
        other = mix(state ^ np.uint64(0xA0761D6478BD642F))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width
        place = (other & np.uint64(0xFFFF)).astype(int) * size >> 16
        counts = (other >> np.uint64(32)).astype(float) * 2.0**-32 < below
        np.minimum.at(best, (row * size + place)[counts], time[counts])
        go_on = time < best.reshape(texts, size).max(axis=1)[row]
        row, state, time, width, below = (x[go_on] for x in (row, state, time, width, below))
    return best.reshape(texts, size)


def band_keys(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """(key, band) rows: a hash of each band of the signature of each text; texts without words have none."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, _, shingle = find_shingles(find_words(part.column("text")))
                row, item, count = bags(row, shingle)
                signature = mix(bag_signatures(row, item, count, len(part), bands * rows).view(np.uint64)).reshape(len(part), bands, rows)
                band = np.full((len(part), bands), 7, np.uint64) * np.arange(1, bands + 1, dtype=np.uint64)
                for k in range(rows):
                    band = mix(band * np.uint64(31) + signature[:, :, k])
                full = np.flatnonzero(np.bincount(row, minlength=len(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.column("key").take(pa.array(np.repeat(full, bands)))), pa.array(band[full].ravel().view(np.int64))], names=["key", "band"],
                )

    return texts.select("key", "text").mapInArrow(sign, "key binary, band long")


def bag_similarity(pairs: DataFrame) -> DataFrame:
    """Weighted Jaccard index of the columns ``text_a`` and ``text_b``: (a, b, similarity)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(len(batch)):
                both = pa.concat_arrays([batch.column(c).slice(k, 1) for c in ("text_a", "text_b")])
                row, item, count = bags(*(x for i, x in enumerate(find_shingles(find_words(both))) if i != 1))
                split = int((row == 0).sum())
                _, x, y = np.intersect1d(item[:split], item[split:], assume_unique=True, return_indices=True)
                shared = np.minimum(count[:split][x], count[split:][y]).sum()
                found.append(shared / max(1, count.sum() - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], names=["a", "b", "similarity"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary, similarity double")


def text_key():
    """128 bits that stand for a text in joins; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row (key, text) per distinct text; copies are combined before the shuffle."""
    return docs.groupBy(text_key().alias("key")).agg(F.first(F.coalesce("text", F.lit(""))).alias("text"))


def similar_pairs(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) of text keys whose texts are at least so similar."""
    named = lambda side: texts.select(F.col("key").alias(side), F.col("text").alias(f"text_{side}"))
    return saved(bag_similarity(pairs.join(named("a"), "a").join(named("b"), "b")).where(F.col("similarity") >= similarity).select("a", "b"), "similar")


def text_shingles(texts: DataFrame) -> DataFrame:
    """(key, size, item, n): each distinct shingle of each text, how often it is there, and the text's number of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, _, shingle = find_shingles(find_words(part.column("text")))
                size = np.bincount(row, minlength=len(part))
                row, item, count = bags(row, shingle)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(row)), *(pa.array(x.astype(np.int64)) for x in (size[row], item, count))], names=["key", "size", "item", "n"],
                )

    return texts.select("key", "text").mapInArrow(run, "key binary, size long, item long, n long")


def early_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """(item, key, size, rest): the shingles by which a text (key, text) can meet those that are at least so similar.

    The shingles of all texts are ordered from rare to frequent.  What two texts share lies in both from
    their first common shingle on, so that shingle must come early enough for ``rest``, all that either
    text has from there, to hold what they need to share.
    """
    shingles = saved(text_shingles(texts), "shingles")
    held = shingles.groupBy("item").agg(F.count("*").alias("texts")).where("texts > 1")
    frequent_first = Window.partitionBy("key").orderBy(F.desc("texts"), "item").rowsBetween(Window.unboundedPreceding, 0)
    early = shingles.join(held, "item").withColumn("rest", F.sum("n").over(frequent_first))
    return early.where(F.col("rest") >= similarity * F.col("size") - 1e-6).select("item", "key", "size", "rest")


def meeting(a: DataFrame, b: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts of different classes (``root``) that share an early shingle and can be so similar."""
    needed = similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6
    meet = (F.col("a.item") == F.col("b.item")) & (F.col("a.root") != F.col("b.root")) & (F.least("a.rest", "b.rest") >= needed)
    return a.alias("a").join(b.alias("b"), meet).select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")).distinct()


def central_pairs(early: DataFrame, similarity: float) -> DataFrame:
    """Possible pairs with the text of each shingle that has least of its own, so that most others are like it."""
    central = F.max_by(F.struct("key", "root", "size", "rest"), F.struct(F.col("rest") / F.col("size"), "key"))
    return meeting(early, early.groupBy("item").agg(central.alias("text")).select("item", "text.*"), similarity)


def possible_pairs(early: DataFrame, similarity: float) -> DataFrame:
    """All possible pairs.  Texts on one template, whose common part comes last, do not meet."""
    return meeting(early, early, similarity)


def linked_texts(texts: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(node, root) of the texts that links join: pairs that share a band and are at least so similar.

    First each band's texts meet two leaders: the smallest key, and a text picked by a hash, which
    differs from band to band.  That joins most families at little cost.  The texts of bands that
    still hold several classes then meet wherever they can be similar enough: first with the most
    central text of each shingle, which joins nearly all of a large family, then all that are still apart.
    """
    keys = saved(band_keys(texts, bands, rows), "bands")
    pair = F.least("key", "b").alias("a"), F.greatest("key", "b").alias("b")
    leaders = keys.groupBy("band").agg(
        F.min("key").alias("one"), F.max("key").alias("other"), F.min_by("key", F.xxhash64("key", "band")).alias("any"),
    ).where("one != other").select("band", F.explode(F.array_distinct(F.array("one", "any"))).alias("b"))
    met = saved(keys.join(leaders, "band").where("key != b").select(*pair).distinct(), "pairs")
    roots = saved(connected_components(similar_pairs(texts, met, similarity)), "roots")

    placed = keys.join(roots.withColumnRenamed("node", "key"), "key", "left").select("band", "key", F.coalesce("root", "key").alias("root"))
    apart = placed.groupBy("band").agg(F.min("root").alias("one"), F.max("root").alias("other"), F.count("*").alias("texts"))
    apart = placed.join(apart.where("one != other and texts > 2"), "band").select("key").distinct()  # two texts have met
    apart = saved(texts.join(apart, "key").select("key", "text"), "apart")
    early = saved(early_shingles(apart, similarity), "early")
    for choose in (central_pairs, possible_pairs):
        rooted = early.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
        pairs = saved(choose(rooted, similarity).join(met, ["a", "b"], "left_anti"), "pairs")
        links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(similar_pairs(apart, pairs, similarity))
        met, roots = met.union(pairs), connected_components(links)
    return roots


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of each document: doc_id, class_id, class_size.

    ``class_id`` is the smallest doc_id of the class.  One row per input row; equal texts, also
    empty or null ones, are one class, and so are texts linked by a chain of similar ones.  A null
    doc_id is kept but names a class only if the class has no other.  Other columns are ignored,
    and an empty table gives an empty result.
    """
    texts = saved(distinct_texts(docs), "texts")
    roots = linked_texts(texts, similarity)
    keyed = docs.select("doc_id", text_key().alias("node"))
    named = keyed.join(roots, "node", "left").select("doc_id", F.coalesce("root", "node").alias("root"))
    classes = named.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(classes, "root").select("doc_id", "class_id", "class_size")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, root))
