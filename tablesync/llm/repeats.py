"""Removal of exact repeats: every byte inside a string of 200 bytes that also starts elsewhere.

Equal strings must meet in one suffix array, but the corpus does not fit one.  Each string of 200
bytes is therefore filed under its anchor, the short substring in it with the smallest hash: equal
strings have equal anchors.  Neighbouring strings with the same anchor form a fragment.  Fragments
whose anchor occurs once hold no repeats; the others are dealt into shards by anchor, equal ones
once with their number, and a suffix array over each shard finds the strings that occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import mix, powers, slices, sliding_least, text_bytes
from tablesync.llm.staging import read_documents, saved
from tablesync.llm.suffixes import common_prefixes, suffix_array

LENGTH = 200
#: Bytes of an anchor.
ANCHOR = 24
#: Bytes of fragments in a shard, about.
SHARD = 1 << 20
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
KEY = ["doc", "mark"]


def fragments(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first start, number of starts, anchor hash, content hash) of each fragment.

    A fragment is a run of starts of ``length`` bytes that share an anchor.
    """
    n = len(data)
    none = (np.zeros(0, int),) * 3 + (np.zeros(0, np.uint64),) * 2
    if n < length:
        return none
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=total[1:])
    back = powers(_INVERSE, n)
    gram = mix((total[ANCHOR:] - total[:-ANCHOR]) * back[: n - ANCHOR + 1])
    tagged = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
    anchor = (sliding_least(tagged, length - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(int)
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: n - length + 1]
    whole = np.arange(n - length + 1) + length <= starts[row + 1]
    cut = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]), [True]])
    first = np.flatnonzero(cut[:-1])
    counts = np.add.reduceat(whole, first)
    first, counts = first[counts > 0], counts[counts > 0]
    end = first + counts + length - 1
    content = mix((total[end] - total[first]) * back[first] + mix((anchor[first] - first).astype(np.uint64)) + counts.astype(np.uint64))
    return row[first], first - starts[row[first]], counts, gram[anchor[first]], content


def file_fragments(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, start, count, anchor, content = fragments(*text_bytes(part.column("text")), length)
                keys = [part.column(c).take(pa.array(row)) for c in KEY]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(start.astype(np.int64)), pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    names=[*KEY, "start", "count", "anchor", "content"],
                )

    return docs.mapInArrow(run, "doc long, mark int, start long, count int, anchor long, content long")


def repeated_starts(shard: pa.Table, length: int) -> pa.Table:
    """Per fragment, the runs of starts whose strings occur twice or more in the shard."""
    data, starts = text_bytes(shard.column("bytes").combine_chunks())
    n = len(shard)
    text = np.zeros(len(data) + n, np.uint16)
    row = np.repeat(np.arange(n), np.diff(starts))
    text[np.arange(len(data)) + row] = data.astype(np.uint16) + 1  # a 0 ends each fragment
    order = suffix_array(text, length)
    group = np.empty(len(text), int)
    group[order] = np.cumsum(common_prefixes(text, order, length) < length)
    copies, count = shard.column("copies").to_numpy(), shard.column("count").to_numpy()
    own = np.repeat(starts[:-1] + np.arange(n) - np.cumsum(count) + count, count) + np.arange(count.sum())
    of = np.repeat(np.arange(n), count)
    seen = np.bincount(group[own], weights=copies[of])
    again = seen[group[own]] >= 2
    edge = np.concatenate([[True], (again[1:] != again[:-1]) | (of[1:] != of[:-1]), [True]])
    first, end = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:]) + 1
    first, end = first[again[first]], end[again[first]]
    base = (np.cumsum(count) - count)[of[first]]
    return pa.table({
        "anchor": shard.column("anchor").combine_chunks().take(pa.array(of[first])), "content": shard.column("content").combine_chunks().take(pa.array(of[first])),
        "from": pa.array(first - base, pa.int64()), "to": pa.array(end - base + length - 1, pa.int64()),
    })


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Union of (from, to) spans as maximal ones."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.column_stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]])


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc, mark, spans): the bytes of each text that lie in a repeated string, as (from, to) pairs."""
    filed = saved(file_fragments(docs, length), "fragments")
    shared = filed.groupBy("anchor").agg(F.count("*").alias("_n")).where("_n > 1").select("anchor")
    filed = saved(filed.join(shared, "anchor"), "shared")
    one = F.min(F.struct("doc", "mark", "start", "count")).alias("one")
    distinct = filed.groupBy("anchor", "content").agg(F.count("*").alias("copies"), one).select("anchor", "content", "copies", "one.*")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    size = (F.col("count") + F.lit(length - 1)).cast("int")
    cut = same_text(distinct, docs).select("anchor", "content", "copies", "count", F.substring(text, (F.col("start") + 1).cast("int"), size).alias("bytes"))
    cut = saved(cut, "cut")
    shards = max(1, cut.agg(F.sum(F.length("bytes"))).first()[0] or 0) // SHARD + 1
    found = cut.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard").applyInArrow(
        lambda shard: repeated_starts(shard, length), "anchor long, content long, from long, to long",
    )
    span = F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    return filed.join(found, ["anchor", "content"]).groupBy(*KEY).agg(F.collect_list(span).alias("spans"))


def same_text(left: DataFrame, docs: DataFrame, how: str = "inner") -> DataFrame:
    right = docs.withColumnsRenamed({c: f"_{c}" for c in KEY})
    same = left["doc"].eqNullSafe(right["_doc"]) & (left["mark"] == right["_mark"])
    return left.join(right, same, how)


def keyed(docs: DataFrame) -> DataFrame:
    """(doc, mark, text): doc_id with a hash of the text, which tells repeated doc_ids apart."""
    return docs.select(F.col("doc_id").cast("long").alias("doc"), F.hash("text").alias("mark"), "text")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, kept (its remaining bytes), n_bytes, n_removed, n_spans.

    Repeats are judged on the input, so every copy of a repeated string goes.  Strings never span
    two documents.  A null text counts as empty, repeated rows are repeats of each other, other
    columns are ignored, and an empty table gives an empty result.
    """
    docs = keyed(docs)
    spans = repeated_spans(docs, length).withColumnsRenamed({c: f"_{c}" for c in KEY})
    joined = docs.join(spans, docs["doc"].eqNullSafe(spans["_doc"]) & (docs["mark"] == spans["_mark"]), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, starts = text_bytes(part.column("text"))
                out = []
                for k, spans in enumerate(part.column("spans")):
                    own = data[starts[k] : starts[k + 1]]
                    merged = np.zeros((0, 2), int)
                    if spans.is_valid:
                        fields = spans.values
                        merged = merge_spans(np.column_stack([fields.field(0).to_numpy(), fields.field(1).to_numpy()]))
                    ends = np.concatenate([[0], merged.ravel(), [len(own)]]).reshape(-1, 2)
                    kept = b"".join(own[a:b].tobytes() for a, b in ends)
                    out.append((kept, len(own), len(own) - len(kept), len(merged)))
                kept, *counts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    return joined.select("doc", "text", "spans").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document once repeated strings of 200 bytes are gone, as a digest."""
    return remove_repeats(read_documents(spark, root)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
