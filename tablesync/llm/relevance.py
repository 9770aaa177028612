"""Cross-entropy difference between a target and a background language model.

Both models predict each word from the one before and are built alike: the same vocabulary, the
same smoothing.  The target model learns from chosen documents, the background from all others.  A
document's score is its mean loss per word under the target model minus that under the background:
the lower, the more it reads like the target.

Every word and word pair has counts of its own, under a hash of 56 bits.  Documents are packed into
blocks of bounded size.  A block hands on its distinct words and pairs once, dealt by hash into
buckets; a bucket adds up what all blocks have of it and gives each block the totals of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import find_words, mix, slices, text_bytes
from tablesync.llm.staging import read_documents, saved

#: Bytes of text in a block, about.
BLOCK = 1 << 23
#: Bytes of text whose words and pairs would fill a bucket, about.
BUCKET = 1 << 24
#: Weight of the pair against the single word, and counts added to every word.
PAIR_WEIGHT, ADDED = 0.6, 0.5
KEY_BITS = 56
_BEFORE, _PAIR = np.uint64(0xA0761D6478BD642F), np.uint64(0x9E3779B97F4A7C15)


def pack_blocks(docs: DataFrame) -> DataFrame:
    """(block, size, packed) rows: neighbouring documents, compressed together, and their bytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([len(text_bytes(part.column("text"))[0])]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "size", "packed"])
                block += 1

    return docs.mapInArrow(run, "block long, size long, packed binary")


def unpack_block(packed: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed.as_buffer()).read_next_batch()


def word_keys(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The document of each word, and three keys for it: the word, the word before it, and the pair.

    Only the keys of words are odd.  A text's first word comes after a mark that all texts share.
    """
    rows, words, at = [np.zeros(0, int)], [np.zeros(0, np.uint64)], 0
    for part in slices(docs, "text"):
        found = find_words(part.column("text"))
        rows.append(found.row + at)
        words.append(found.hash)
        at += len(part)
    row, word = np.concatenate(rows), np.concatenate(words)
    start = np.concatenate([[True], row[1:] != row[:-1]])[: len(row)]
    before = mix(np.where(start, np.uint64(0), np.roll(word, 1)) ^ _BEFORE)
    keys = np.stack([word, before, mix(before * _PAIR + word)]) >> np.uint64(64 - KEY_BITS)
    keys[0] |= np.uint64(1)
    keys[1:] &= ~np.uint64(1)
    return row, keys


def count_keys(docs: pa.RecordBatch, row: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place among them of each key, and how often background and target have them."""
    known, place = np.unique(keys, return_inverse=True)
    place = place.reshape(keys.shape)
    learned = np.broadcast_to(docs.column("target").to_numpy(zero_copy_only=False).astype(bool)[row], keys.shape)
    return known, place, np.stack([np.bincount(place[learned == side], minlength=len(known)) for side in (False, True)])


def squeeze(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed by the place of their bytes, as most high ones are 0."""
    return pa.Codec("zstd", 1).compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), asbytes=True)


def stretch(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.Codec("zstd").decompress(packed, 8 * n, asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def count_blocks(blocks: DataFrame, buckets: int) -> DataFrame:
    """(bucket, block, n, keys, counts) rows: the n keys that a block has in a bucket, and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([-(-(k << KEY_BITS) // buckets) for k in range(buckets + 1)], np.uint64)
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("packed")):
                docs = unpack_block(packed)
                known, _, counts = count_keys(docs, *word_keys(docs))
                at = np.searchsorted(known, edges)
                rows = [
                    {"bucket": k, "block": block, "n": int(b - a), "keys": squeeze(np.diff(known[a:b], prepend=np.uint64(0))), "counts": squeeze(counts[:, a:b])}
                    for k, (a, b) in enumerate(zip(at[:-1], at[1:])) if a < b
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("n", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return blocks.select("block", "packed").mapInArrow(run, "bucket int, block long, n long, keys binary, counts binary")


def add_bucket(rows: pa.Table) -> pa.Table:
    """For each block, the totals of its keys in the order of the keys.

    One row also has the bucket's distinct words and how many words background and target have.
    """
    n = rows.column("n").to_pylist()
    keys = np.concatenate([np.cumsum(stretch(x, k)) for x, k in zip(rows.column("keys").to_pylist(), n)])
    counts = np.concatenate([stretch(x, 2 * k).reshape(2, k) for x, k in zip(rows.column("counts").to_pylist(), n)], axis=1)
    known, place = np.unique(keys, return_inverse=True)
    totals = np.stack([np.bincount(place, c, len(known)).astype(np.int64) for c in counts])
    word, ends = known & 1 == 1, np.cumsum(n)
    once = lambda x: pa.array([int(x)] + [0] * (len(n) - 1), pa.int64())
    return pa.table({
        "bucket": rows.column("bucket"), "block": rows.column("block"), "n": rows.column("n"),
        "totals": pa.array([squeeze(totals[:, place[end - k : end]]) for end, k in zip(ends, n)], pa.binary()),
        "words": once(word.sum()), "background": once(totals[0, word].sum()), "target": once(totals[1, word].sum()),
    })


def own_counts(row: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How often the text that each word is in has the word's key."""
    _, at, count = np.unique(row << 32 | place, return_inverse=True, return_counts=True)
    return count[at]


def word_loss(counts: np.ndarray, own: np.ndarray, size: float) -> np.ndarray:
    """Negative log probability of each word after the one before it, without the counts in ``own``.

    ``counts`` has those of the word, of the word before it and of the pair.
    """
    words, before, pairs = counts - own
    alone = (words + ADDED) / size
    return -np.log(np.where(before > 0, PAIR_WEIGHT * pairs / np.maximum(before, 1) + (1 - PAIR_WEIGHT) * alone, alone))


def cross_entropy_difference(docs: DataFrame) -> DataFrame:
    """Score documents by rows with ``doc_id``, ``text`` and ``target`` (whether the target model learns from it).

    Returns doc_id, n_words, target_loss, background_loss and difference, one row per input row.
    A document's own words are taken out of the model that learned from it, so all are judged as
    unseen.  The losses are means per word; a text without words has no losses and a difference of 0.  A
    null ``target`` is background.  An empty table gives an empty result.
    """
    kind = dict(docs.dtypes)["doc_id"]
    blocks = saved(pack_blocks(docs.select("doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"))), "blocks")
    buckets = (blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET + 1
    totals = saved(count_blocks(blocks, buckets).groupBy("bucket").applyInArrow(
        add_bucket, "bucket int, block long, n long, totals binary, words long, background long, target long",
    ), "totals")
    vocabulary, *learned = (n or 0 for n in totals.agg(F.sum("words"), F.sum("background"), F.sum("target")).first())
    sizes = [max(1, n + ADDED * vocabulary) for n in learned]

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        docs = unpack_block(block.column("packed")[0])
        row, keys = word_keys(docs)
        _, place, model = count_keys(docs, row, keys)
        found = sorted(zip(*(totals.column(c).to_pylist() for c in ("bucket", "n", "totals"))))
        if found:
            model = np.concatenate([stretch(packed, 2 * n).reshape(2, n) for _, n, packed in found], axis=1)
        n = np.bincount(row, minlength=len(docs))
        own = np.stack([own_counts(row, p) for p in place])
        in_target = docs.column("target").to_numpy(zero_copy_only=False).astype(bool)[row]
        background, target = (
            np.bincount(row, word_loss(model[side][place], np.where(in_target == side, own, 0), sizes[side]), len(docs)) / np.maximum(n, 1) for side in (0, 1)
        )
        none = n == 0
        return pa.table({
            "doc_id": docs.column("doc_id"), "n_words": pa.array(n), "target_loss": pa.array(target, mask=none),
            "background_loss": pa.array(background, mask=none), "difference": pa.array(target - background),
        })

    return blocks.select("block", "packed").groupBy("block").cogroup(totals.select("block", "bucket", "n", "totals").groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_words long, target_loss double, background_loss double, difference double",
    )


def relevant_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much each document reads like the ones labelled as good."""
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1").select("doc_id", F.lit(True).alias("target")).distinct()
    # labels grow with the documents, so they are never broadcast
    return cross_entropy_difference(read_documents(spark, root).join(good.hint("merge"), "doc_id", "left"))
