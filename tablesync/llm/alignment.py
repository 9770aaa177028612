"""Align the tokens of two tokenizers over the same text.

A matrix of tokens by bytes says which bytes a token covers.  The product of one tokenizer's matrix
with the other's transposed has an entry for each pair of tokens that overlap: a link.  Where tokens
of both end at the same byte, they fall into groups; the product of the token-by-group matrices has
an entry for each pair that shares a group.  The matrices are compressed sparse rows, and a product
is taken row by row.

How telling a link is depends on the whole collection: in how many documents the same two token
ids are linked, and whether that is the most for the first one.  Documents are worked on in
blocks.  A block hands on each of its id pairs once and gets the pair's total back.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.llm.relevance import squeeze, stretch
from tablesync.llm.shingles import slices
from tablesync.llm.staging import read_documents, saved
from tablesync.llm.tokens import byte_level

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Bytes of text in a block, about, and of texts aligned together.
BLOCK, TOGETHER = 1 << 23, 1 << 20
PAIR_BITS = 32


class Tokenizer(NamedTuple):
    """``encode`` gives the ids of each text, ``pieces`` the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    pieces: list[bytes]


@lru_cache(maxsize=4)
def byte_level_tokenizer(path: str) -> Tokenizer:
    """A byte-level BPE vocabulary, which sees a space before each text."""
    vocabulary = byte_level(path)
    pieces = [b""] * (max(vocabulary.ranks.values()) + 1)
    for piece, k in vocabulary.ranks.items():
        pieces[k] = piece
    return Tokenizer(lambda texts: [vocabulary.encode(" " + x) for x in texts], pieces)


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> Tokenizer:
    """A ``sentencepiece`` model, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    pieces = [bytes([int(n[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode() for n in names]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), pieces)


class Rows(NamedTuple):
    """A sparse matrix of ones: row i has them in the columns ``column[start[i]:start[i + 1]]``."""

    start: np.ndarray
    column: np.ndarray


def spans(sizes: np.ndarray) -> Rows:
    """Row i covers the next ``sizes[i]`` columns."""
    start = np.concatenate([[0], np.cumsum(sizes)])
    return Rows(start, np.arange(start[-1]))


def transposed(m: Rows, columns: int) -> Rows:
    row = np.repeat(np.arange(len(m.start) - 1), np.diff(m.start))
    return Rows(np.concatenate([[0], np.cumsum(np.bincount(m.column, minlength=columns))]), row[np.argsort(m.column, kind="stable")])


def product(a: Rows, b: Rows) -> Rows:
    """The places where a·b is not zero, row by row: each entry (i, k) of ``a`` adds row k of ``b`` to row i.

    Along a row of ``a`` the rows of ``b`` must rise, as they do for tokens in the order of a text.
    """
    size = np.diff(b.start)[a.column]
    ends = np.concatenate([[0], np.cumsum(size)])
    row = np.repeat(np.repeat(np.arange(len(a.start) - 1), np.diff(a.start)), size)
    column = b.column[np.arange(ends[-1]) + np.repeat(b.start[a.column] - ends[:-1], size)]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (column[1:] != column[:-1])
    return Rows(np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(a.start) - 1))]), column[new])


class Alignment(NamedTuple):
    """The tokens of several texts, one after the other, with what links them."""

    a: np.ndarray  # ids of the first tokenizer
    b: np.ndarray
    a_ends: np.ndarray  # where each text's tokens end
    b_ends: np.ndarray
    links: Rows  # tokens of ``a`` by tokens of ``b``
    a_group: np.ndarray  # group of each token, rising
    b_group: np.ndarray


def align(texts: list[str | None], first: Tokenizer, second: Tokenizer) -> Alignment:
    """Encode texts twice and link the tokens; a text that either tokenizer changes has none."""
    plain = [x or "" for x in texts]
    both = []
    for x, *ids in zip(plain, first.encode(plain), second.encode(plain)):
        whole = (" " + x).encode()
        same = x and all(b"".join(map(t.pieces.__getitem__, i)) == whole for t, i in zip((first, second), ids))
        both.append(ids if same else ([], []))
    a, b = (np.frombuffer(array("i", chain.from_iterable(ids[k] for ids in both)), np.int32) for k in (0, 1))
    a_ends, b_ends = (np.cumsum([len(ids[k]) for ids in both]) for k in (0, 1))
    over_a, over_b = (spans(piece_sizes(t)[ids]) for t, ids in ((first, a), (second, b)))
    size = over_a.start[-1]
    links = product(over_a, transposed(over_b, size))
    shared = np.zeros(size + 1, np.int64)
    shared[np.intersect1d(over_a.start, over_b.start, assume_unique=True)] = 1
    group = np.cumsum(shared) - 1
    return Alignment(a, b, a_ends, b_ends, links, group[over_a.start[:-1]], group[over_b.start[:-1]])


def piece_sizes(tokenizer: Tokenizer) -> np.ndarray:
    return np.fromiter(map(len, tokenizer.pieces), np.int64, len(tokenizer.pieces))


@lru_cache(maxsize=4)
def written_ids(n: int) -> np.ndarray:
    """Each id below ``n`` followed by a comma, then by a bar, then by a semicolon."""
    return np.array([b"%d%c" % (k, mark) for mark in b",|;" for k in range(n)], object)


def group_texts(found: Alignment, n_ids: int) -> list[bytes]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    last_a = np.append(found.a_group[1:] != found.a_group[:-1], True)[: len(found.a)]
    last_b = np.append(found.b_group[1:] != found.b_group[:-1], True)[: len(found.b)]
    order = np.empty(len(found.a) + len(found.b), np.int64)
    order[np.arange(len(found.a)) + np.searchsorted(found.b_group, found.a_group, side="left")] = found.a + n_ids * last_a
    order[np.arange(len(found.b)) + np.searchsorted(found.a_group, found.b_group, side="right")] = found.b + 2 * n_ids * last_b
    words = written_ids(n_ids)[order].tolist()
    ends = (found.a_ends + found.b_ends).tolist()
    return [b"".join(words[i:j])[:-1] for i, j in zip([0, *ends], ends)]


def per_text(ends: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` over each text's tokens."""
    total = np.concatenate([[0], np.cumsum(marks)])[np.concatenate([[0], ends])]
    return np.diff(total)


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """The tokens of each document under both tokenizers and what links them.

    Returns doc_id, ``a`` and ``b`` (ids), ``first_b`` and ``last_b`` (for each token of ``a`` the first
    and the last place in ``b`` that it overlaps; all between are linked too), ``a_group`` and ``b_group``
    (tokens with the same number are linked by their group).  Rules as in ``alignment_counts``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_tokenizer(byte_level), piece_tokenizer(pieces)
        for batch in batches:
            for part in slices(batch, "text", TOGETHER):
                found = align(part.column("text").to_pylist(), first, second)
                a_from, b_from = (np.concatenate([[0], e]) for e in (found.a_ends, found.b_ends))
                before = np.repeat(b_from[:-1], np.diff(a_from))
                start = np.append(found.a_group, 0)[a_from[:-1].clip(max=len(found.a))]
                lists = [
                    (a_from, found.a), (b_from, found.b), (a_from, found.links.column[found.links.start[:-1]] - before),
                    (a_from, found.links.column[found.links.start[1:] - 1] - before),
                    (a_from, found.a_group - np.repeat(start, np.diff(a_from))), (b_from, found.b_group - np.repeat(start, np.diff(b_from))),
                ]
                arrays = [pa.ListArray.from_arrays(pa.array(e, pa.int32()), pa.array(x, pa.int32())) for e, x in lists]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays], names=["doc_id", "a", "b", "first_b", "last_b", "a_group", "b_group"])

    lists = ", ".join(f"{c} array<int>" for c in ("a", "b", "first_b", "last_b", "a_group", "b_group"))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {lists}")


def aligned_blocks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per block: its documents' own figures, its id pairs with the number of documents that link each,
    and for each document which of these pairs it links how often."""

    def summary(part: pa.RecordBatch, first: Tokenizer, second: Tokenizer) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        found = align(part.column("text").to_pylist(), first, second)
        count = np.diff(found.links.start)
        pair = np.repeat(found.a.astype(np.int64), count) << PAIR_BITS | found.b[found.links.column]
        text = np.repeat(np.repeat(np.arange(len(part)), np.diff(found.a_ends, prepend=0)), count)
        known, place = np.unique(pair, return_inverse=True)
        entries, times = np.unique(text * max(1, len(known)) + place, return_counts=True)
        ends_group = np.append(found.a_group[1:] != found.a_group[:-1], True)[: len(found.a)]
        b_in_group = np.bincount(found.b_group, minlength=1)
        groups = [hashlib.sha256(g).hexdigest() if g else "" for g in group_texts(found, max(len(first.pieces), len(second.pieces)))]
        columns = {
            "doc_id": part.column("doc_id"), "n_a": np.diff(found.a_ends, prepend=0), "n_b": np.diff(found.b_ends, prepend=0),
            "n_groups": per_text(found.a_ends, ends_group), "n_links": per_text(found.a_ends, count),
            "n_group_links": per_text(found.a_ends, b_in_group[found.a_group]), "groups_sha256": groups,
            "entries": np.bincount(entries // max(1, len(known)), minlength=len(part)),
        }
        return pa.RecordBatch.from_pydict(columns), known[entries % max(1, len(known))], times

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_tokenizer(byte_level), piece_tokenizer(pieces)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for whole in slices(batch, "text", BLOCK):
                figures, pairs, times = zip(*(summary(part, first, second) for part in slices(whole, "text", TOGETHER)))
                known, place, n = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
                rank = np.argsort(np.argsort(-n, kind="stable"), kind="stable")  # small numbers for frequent pairs
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, figures[0].schema) as stream:
                    for f in figures:
                        stream.write_batch(f)
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "figures": sink.getvalue().to_pybytes(), "n_pairs": len(known), "pairs": squeeze(known), "documents": squeeze(n),
                    "n_entries": len(place), "entries": squeeze(rank[place]), "times": squeeze(np.concatenate(times)),
                }], pa.schema([(c, t) for c, t in zip(
                    ("block", "figures", "n_pairs", "pairs", "documents", "n_entries", "entries", "times"),
                    (pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary(), pa.binary()))]))
                block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "block long, figures binary, n_pairs long, pairs binary, documents binary, n_entries long, entries binary, times binary",
    )


def block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per id pair of a block."""
    for batch in batches:
        for row in batch.to_pylist():
            pair, n = stretch(row["pairs"], row["n_pairs"]), stretch(row["documents"], row["n_pairs"])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(pair), row["block"])), pa.array(pair >> PAIR_BITS), pa.array(pair & (1 << PAIR_BITS) - 1), pa.array(n),
            ], names=["block", "a", "b", "n"])


def count_links(block: pa.Table, totals: pa.Table) -> pa.Table:
    """The figures of a block's documents with the counts of their links."""
    row = block.to_pylist()[0]
    figures = pa.ipc.open_stream(row["figures"]).read_all()
    n = stretch(row["documents"], row["n_pairs"])
    order = np.lexsort((totals.column("b").to_numpy(), totals.column("a").to_numpy()))[np.argsort(-n, kind="stable")]
    count, best = (totals.column(c).to_numpy()[order] for c in ("count", "best"))
    entries, times = (stretch(row[c], row["n_entries"]) for c in ("entries", "times"))
    ends = np.cumsum(figures.column("entries").to_numpy())
    for name, marks in (("n_best", times * best[entries]), ("count_sum", times * count[entries])):
        figures = figures.append_column(name, pa.array(per_text(ends, marks)))
    return figures.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"])


def alignment_counts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How well the tokens of two tokenizers fit together in each document.

    ``byte_level`` and ``pieces`` are the vocabulary files.  Returns, one row per input row: doc_id; n_a
    and n_b, the tokens; n_groups; n_links, the overlapping pairs; n_best, those links whose two ids
    are linked in more documents than the first id is with any other (ties included); count_sum, in how
    many documents each link's ids are linked, summed; groups_sha256 of ``a1,a2|b1;a3|b2,b3``; and
    n_group_links, the pairs that share a group.

    A text that is null, empty or not given back unchanged by both tokenizers has no tokens: zeros and
    an empty groups_sha256.  Texts of any length are encoded whole, names of special tokens as plain text.
    Repeated rows count as documents of their own.  Other columns are neither read nor returned,
    whatever their names.  An empty table gives an empty result.
    """
    blocks = saved(aligned_blocks(docs, byte_level, pieces), "aligned")
    pairs = blocks.select("block", "n_pairs", "pairs", "documents").mapInArrow(block_pairs, "block long, a long, b long, n long")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = F.max("count").over(Window.partitionBy("a"))  # an id has at most as many partners as the other vocabulary has ids
    ranked = counts.withColumn("best", (F.col("count") == most).cast("long"))
    totals = pairs.drop("n").join(ranked, ["a", "b"]).select("block", "a", "b", "count", "best")
    return blocks.drop("pairs").groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        count_links, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, n_group_links long",
    )


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under a byte-level and a sentence-piece vocabulary from the folder ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_counts(read_documents(spark, root), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))
