"""Exact copies of documents, told by every byte of their texts.

Each task puts its texts into a compressed radix trie, whose terminal nodes hold how many documents
have the text and which of them is to stay.  A terminal's string starts with the length and a hash
of the text, and these two also name the text's owner: the one task that puts what all tasks found
of it into a trie again.  An owner gets its strings in order, so once it holds too many it writes
out whole subtrees, of which no more can come.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import pack, unpack
from tablesync.llm.staging import read_documents

#: Bytes of text that a trie holds before it writes out subtrees.
ROOM = 1 << 26
#: Each string starts with the length and the hash of its text, eight bytes each.
HEAD, HEAD_SIZE = ">Qq", 16


class Terminal:
    """A string, the id that stays for it, and how many rows have it."""

    __slots__ = ("string", "best", "rows")

    def __init__(self, string: bytes, best: int | None, rows: int):
        self.string, self.best, self.rows = string, best, rows


class Branch:
    """Strings that are alike before ``place``, by their byte there."""

    __slots__ = ("place", "below")

    def __init__(self, place: int, below: dict[bytes, Branch | Terminal]):
        self.place, self.below = place, below


def first_difference(a: bytes, b: bytes) -> int:
    """The first place where two different strings differ."""
    same, reach = 0, 16
    while a[same : same + reach] == b[same : same + reach]:
        same, reach = same + reach, 2 * reach
    while reach > 1:
        reach //= 2
        if a[same : same + reach] == b[same : same + reach]:
            same += reach
    return same


class Trie:
    """A compressed radix trie of strings of which none starts with another."""

    def __init__(self, better: Callable[[int, int], int]):
        self.better, self.root, self.held = better, None, 0

    def add(self, string: bytes, best: int | None, rows: int = 1) -> None:
        near = self.root
        while isinstance(near, Branch):
            near = near.below.get(string[near.place : near.place + 1]) or next(iter(near.below.values()))
        if near is not None and near.string == string:
            near.rows += rows
            near.best = self.better(near.best, best) if None not in (near.best, best) else best if near.best is None else near.best
            return
        new = Terminal(string, best, rows)
        self.held += len(string)
        if near is None:
            self.root = new
            return
        place = first_difference(near.string, string)
        above, node = None, self.root
        while isinstance(node, Branch) and node.place < place:
            above, node = node, node.below[string[node.place : node.place + 1]]
        if isinstance(node, Branch) and node.place == place:
            node.below[string[place : place + 1]] = new
            return
        fork = Branch(place, {near.string[place : place + 1]: node, string[place : place + 1]: new})
        if above is None:
            self.root = fork
        else:
            above.below[string[above.place : above.place + 1]] = fork

    def shed(self, string: bytes) -> Iterator[Terminal]:
        """Take out all subtrees but the one of strings with the length and hash of ``string``."""
        node = self.root
        while isinstance(node, Branch) and node.place < HEAD_SIZE:
            on = string[node.place : node.place + 1]
            for byte in [b for b in node.below if b != on]:
                yield from self.take(node.below.pop(byte))
            node = node.below[on]

    def take(self, node: Branch | Terminal | None) -> Iterator[Terminal]:
        stack = [node] if node else []
        while stack:
            node = stack.pop()
            if isinstance(node, Branch):
                stack.extend(node.below.values())
            else:
                self.held -= len(node.string)
                yield node


def distinct_texts(rows: Iterator[tuple[bytes, int, int | None, int]], better: Callable[[int, int], int], room: int) -> Iterator[list[Terminal]]:
    """Terminals for (text, hash, id, rows), a list whenever the trie held more than ``room`` bytes.

    Two lists have a text in common only if other lengths or hashes came between its rows.
    """
    trie = Trie(better)
    for text, key, best, n in rows:
        string = struct.pack(HEAD, len(text), key) + text
        trie.add(string, best, n)
        if trie.held > room:
            yield list(trie.shed(string))
    yield list(trie.take(trie.root))


def text_groups(docs: DataFrame, keep: str = "largest", room: int = ROOM) -> DataFrame:
    """One row per distinct text of ``docs`` (doc_id, text): text_sha256, keep_id and group_size."""
    better = {"largest": max, "smallest": min}[keep]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((text.as_buffer().to_pybytes(), key, doc_id, 1) for b in batches
                for text, key, doc_id in zip(b.column(0).cast(pa.large_binary()), b.column(1).to_pylist(), b.column(2).to_pylist()))
        for found in distinct_texts(rows, better, room):
            for at in range(0, len(found), 1000):
                part = found[at : at + 1000]
                heads = [struct.unpack_from(HEAD, t.string) for t in part]
                yield pa.RecordBatch.from_arrays([
                    pa.array([h[0] for h in heads], pa.int64()), pa.array([h[1] for h in heads], pa.int64()),
                    pack(pa.array([t.string[HEAD_SIZE :] for t in part], pa.large_binary())),
                    pa.array([t.best for t in part], pa.int64()), pa.array([t.rows for t in part], pa.int64()),
                ], names=["length", "hash", "packed", "best", "rows"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((text.as_buffer().to_pybytes(), key, best, n) for b in batches
                for text, key, best, n in zip(unpack(b.column("packed")), *(b.column(c).to_pylist() for c in ("hash", "best", "rows"))))
        for found in distinct_texts(rows, better, room):
            yield pa.RecordBatch.from_arrays([
                pa.array([hashlib.sha256(memoryview(t.string)[HEAD_SIZE :]).hexdigest() for t in found], pa.string()),
                pa.array([t.best for t in found], pa.int64()), pa.array([t.rows for t in found], pa.int64()),
            ], names=["text_sha256", "keep_id", "group_size"])

    text = F.coalesce("text", F.lit(""))
    found = docs.select(text, F.xxhash64(text), F.col("doc_id").cast("long")).mapInArrow(combine, "length long, hash long, packed binary, best long, rows long")
    owned = found.repartition("length", "hash").sortWithinPartitions("length", "hash")
    return owned.mapInArrow(own, "text_sha256 string, keep_id long, group_size long")


def exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Say for each document which one of all that have its very text stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input row; ``keep`` is
    ``largest`` or ``smallest``, by doc_id.  A null text counts as an empty one, and texts of any
    length are compared whole.  A null doc_id stays only where its group has no other.  Of rows alike in
    doc_id and text one is kept.  Other columns of ``docs`` are neither read nor returned, whatever
    their names.  An empty table gives an empty result.
    """
    groups = text_groups(docs, keep).where("group_size > 1")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    counted = rows.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("_n"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        counted.join(groups, "text_sha256", "left")
        .select("*", F.explode(F.sequence(F.lit(1), "_n")).alias("_copy"))
        .select(
            "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            (F.col("doc_id").eqNullSafe(keep_id) & (F.col("_copy") == 1)).alias("kept"), "text_sha256",
        )
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with the one of each group of equal texts that stays: that with the largest doc_id."""
    return exact_copies(read_documents(spark, root))
