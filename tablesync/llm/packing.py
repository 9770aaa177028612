"""Best-fit packing of tokenised documents into sequences of fixed length.

How many sequences are needed depends only on how many pieces there are of each length, a table
of at most ``room`` rows.  On it, a linear program over configurations (the ways to fill one
sequence) is solved by multiplicative weights: lengths that are still short of sequences gain
weight, and a knapsack dynamic program finds, for every length at once, the heaviest
configuration that holds it.  The solution is rounded down to whole sequences, and best fit packs
the few pieces that are left.  Spark then deals the pieces to the places of this plan.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.numbering import numbered
from tablesync.llm.staging import read_documents, saved
from tablesync.llm.tokens import byte_level

ROOM = 2048
#: Id that ends each document.
END = 0
VOCABULARY = "byte_bpe_50k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n: int, room: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` ids: full ones, only the first may be shorter."""
    first = n % room or room
    return [(0, first), *((s, room) for s in range(first, n, room))]


def tokenised_pieces(docs: DataFrame, vocabulary: str, room: int = ROOM) -> DataFrame:
    """One row per piece of each document's ids, which end with an id of 0 (null text: only that)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level(vocabulary, special=True)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encoding.encode(text.as_py() or ""), END], "<u4").tobytes()
                for k, (start, length) in enumerate(cut(len(ids) // 4, room)):
                    out.append((doc_id, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = zip(*out) if out else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, PIECES)


def heaviest_fill(weight: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Per free space 0..room: the greatest weight of pieces that fit, and the piece to put first (0: none)."""
    best, first = np.zeros(room + 1), np.zeros(room + 1, int)
    for space in range(1, room + 1):
        total = weight[1 : space + 1] + best[space - 1 :: -1][:space]
        k = int(total.argmax())
        if total[k] > best[space - 1] + 1e-12:
            best[space], first[space] = total[k], k + 1
        else:
            best[space], first[space] = best[space - 1], 0
    return best, first


def configuration(length: int, first: np.ndarray, room: int) -> tuple[int, ...]:
    """The heaviest configuration that holds ``length``, longest piece first."""
    pieces, space = [length], room - length
    while space > 0:
        if first[space]:
            pieces.append(int(first[space]))
            space -= first[space]
        else:
            space -= 1
    return tuple(sorted(pieces, reverse=True))


def solve_configurations(count: np.ndarray, room: int, rounds: int, rate: float = 2.0) -> dict[tuple[int, ...], float]:
    """Fractional sequences per configuration that cover ``count`` pieces of each length.

    Each round adds, for every length, a share of the sequences it still asks for; coverage so far
    sets the weights of the next round.
    """
    lengths = np.flatnonzero(count)
    covered, use = np.zeros(room + 1), defaultdict(float)
    size = np.arange(room + 1) / room
    for k in range(1, rounds + 1):
        behind = np.where(count > 0, k / rounds - covered / np.maximum(count, 1), 0)
        weight = np.where(count > 0, size * np.exp(rate * np.clip(behind, -3, 3) * 0.1), -np.inf)
        _, first = heaviest_fill(weight, room)
        for length in lengths[::-1]:
            short = count[length] * k / rounds - covered[length]
            if short > 0:
                pieces = Counter(configuration(int(length), first, room))
                times = short / pieces[length]
                use[tuple(sorted(pieces.elements(), reverse=True))] += times
                for piece, n in pieces.items():
                    covered[piece] += n * times
    return use


def best_fit(count: np.ndarray, room: int) -> Counter:
    """Sequences per configuration when the longest pieces go first, each to the fullest place it fits.

    Sequences with equal contents are packed together, so the work does not grow with the counts.
    """
    open_at: dict[int, Counter] = defaultdict(Counter)
    full: Counter = Counter()
    for length in np.flatnonzero(count)[::-1].tolist():
        left = int(count[length])
        while left and (space := next((s for s in sorted(open_at) if s >= length), 0)):
            pieces, n = open_at[space].popitem()
            taken = min(n, left)
            if n > taken:
                open_at[space][pieces] += n - taken
            elif not open_at[space]:
                del open_at[space]
            if space > length:
                open_at[space - length][(*pieces, length)] += taken
            else:
                full[(*pieces, length)] += taken
            left -= taken
        each = room // length
        for pieces, times in ((each, left // each), (left % each, 1)):
            if pieces and times:
                (open_at[space] if (space := room - pieces * length) else full)[(length,) * pieces] += times
    for partly in open_at.values():
        full.update(partly)
    return full


def plan_sequences(counts: dict[int, int], room: int = ROOM, rounds: int = 24) -> Counter:
    """Whole sequences per configuration that hold every piece exactly once."""
    left = np.zeros(room + 1, int)
    for length, n in counts.items():
        left[length] = n
    plan: Counter = Counter()
    for pieces, times in sorted(solve_configurations(left, room, rounds).items(), key=lambda x: (sum(x[0]), x[1], x[0]), reverse=True):
        need = Counter(pieces)
        whole = min(int(times), *(int(left[p]) // n for p, n in need.items()))
        if whole and sum(pieces) == room:
            plan[pieces] += whole
            for p, n in need.items():
                left[p] -= n * whole
    return plan + best_fit(left, room)


def places(plan: Counter) -> pd.DataFrame:
    """For each length, which of its pieces (by rank) go to which sequences, and where in them."""
    taken, out, sequence = Counter(), [], 0
    for pieces, times in sorted(plan.items(), reverse=True):
        offset = 0
        for length in pieces:
            out.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(out, columns=["length", "first", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, room: int = ROOM) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``room`` tokens (columns ``length`` and others).

    Equal lengths are told apart by the other columns; fully equal rows are interchangeable.  An
    empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``room`` rows
    plan = places(plan_sequences(counts, room))
    reach = 1 << 40
    key = (plan["length"] * reach + plan["first"]).to_numpy()
    first, sequence, offset = (plan[c].to_numpy() for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(key, length.to_numpy() * reach + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + rank.to_numpy() - first[at], "offset": offset[at]})

    ranked = numbered(pieces, ["length"], pieces.columns, "_rank")
    return ranked.withColumn("_at", place("length", "_rank")).select(*pieces.columns, "_at.*")


def pack_documents(docs: DataFrame, vocabulary: str, room: int = ROOM) -> DataFrame:
    """Tokenise documents and pack their pieces; only documents longer than a sequence are cut."""
    return pack(saved(tokenised_pieces(docs, vocabulary, room), "pieces"), room)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(read_documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
