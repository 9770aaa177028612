"""Toxic documents by a string kernel on character subsequences.

The kernel of two words counts the groups of three characters that both hold in the same order,
gaps allowed, with less weight for wider gaps: an insult keeps most of its groups when characters
are inserted, swapped or cut off.  A support vector machine separates words that mark toxic
documents from ordinary ones, seen through their kernel with a few landmark words (the Nystroem
method).  Its decision is linear in the groups of three, so scoring a text is a sum over a table
of group weights; no word is ever compared with a landmark again.

Labels belong to documents, not to words.  Training first finds words that toxic documents hold far
more often than others, then learns against the ordinary words that come closest to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.shingles import find_shingles, find_words, mix, slices, text_bytes
from tablesync.llm.staging import read_documents, saved

#: The model is fitted on so many labelled documents at most.
SAMPLE = 20_000
#: Most toxic and ordinary words the machine learns from, and landmarks.
TOXIC_WORDS, PLAIN_WORDS, LANDMARKS = 2_000, 4_000, 256
#: A group of three spans so many characters at most; each further character costs this factor.
SPAN, DECAY = 6, 0.6
#: Cost of errors on all toxic and on all plain words; a text has many words, so false alarms cost more.
TOXIC_COST, PLAIN_COST = 20_000, 100_000
#: Characters are told apart in so many classes.
CLASSES = 64
GAPS = [(i, j) for j in range(2, SPAN) for i in range(1, j)]


def character_classes() -> np.ndarray:
    """Class of each UTF-8 byte: letters without case 1 to 26, digits 27 to 36, others shared; 0 is skipped.

    White space and ASCII punctuation are skipped, also inside a word.
    """
    out = np.zeros(256, np.int64)
    for k in range(26):
        out[[65 + k, 97 + k]] = k + 1
    out[48:58] = np.arange(27, 37)
    out[128:192] = 37 + np.arange(64) % 27  # second bytes of accented letters tell them apart
    return out


CLASS = character_classes()


@dataclass
class Letters:
    """Characters that count, in order, and the word each is in."""

    kind: np.ndarray
    word: np.ndarray
    row: np.ndarray


def find_letters(texts: pa.Array) -> Letters:
    """Words of texts as character classes; single characters in a row (``i d i o t``) form one word."""
    data, starts = text_bytes(texts)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = space[:-1]
    new[starts[(starts > 0) & (starts < len(data))]] = True
    kind = CLASS[data]
    use = np.flatnonzero(kind)
    word = np.cumsum(new[:-1])[use] - 1
    if len(use):
        size = np.bincount(word)
        present = np.flatnonzero(size)
        row = np.searchsorted(starts, use, side="right") - 1
        first = np.concatenate([[True], word[1:] != word[:-1]])
        of_row, short = row[first], size[present] == 1
        joined = np.zeros(len(present), bool)
        joined[1:] = short[1:] & short[:-1] & (of_row[1:] == of_row[:-1])
        place = np.zeros(len(size), np.int64)
        place[present] = np.cumsum(~joined) - 1
        return Letters(kind[use], place[word], row)
    return Letters(kind[use], word, word)


def groups(letters: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(first character's place, code of the group of three, weight) for each pair of gaps."""
    kind, word = letters.kind, letters.word
    for i, j in GAPS:
        at = np.flatnonzero(word[j:] == word[:-j]) if len(word) > j else np.zeros(0, int)
        yield at, (kind[at] * CLASSES + kind[at + i]) * CLASSES + kind[at + j], DECAY ** (j - 2)


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, group, weight) of normalised words, as a sparse matrix."""
    letters = find_letters(pa.array([w.replace(" ", "") for w in words]))
    found = [(letters.row[at], code, np.full(len(at), weight)) for at, code, weight in groups(letters)]
    row, code, weight = (np.concatenate(x) for x in zip(*found))
    norm = np.sqrt(np.bincount(row, weight**2, len(words)))
    return row, code, weight / norm[row]


def against(dense: np.ndarray, sparse: tuple[np.ndarray, np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Kernel of ``n`` sparse words with words given as dense rows of group weights."""
    row, code, weight = sparse
    order = np.argsort(row, kind="stable")
    row, code, weight = row[order], code[order], weight[order]
    out = np.zeros((n, len(dense)))
    present, first = np.unique(row, return_index=True)
    for k, vector in enumerate(dense):
        if len(first):
            out[present, k] = np.add.reduceat(vector[code] * weight, first)
    return out


def support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        margin = y * (x @ w)
        on = margin < 1
        slope = ridge @ w - 2 * x[on].T @ (cost * y * (1 - margin))[on]
        move = np.linalg.solve(ridge + 2 * (x[on] * cost[on, None]).T @ x[on], slope)
        w = w - move
        if np.abs(move).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_group_weights(toxic: list[str], plain: list[str]) -> tuple[np.ndarray, float]:
    """Weight of each group of three and the bias of a kernel machine that tells toxic words."""
    marks = toxic[: LANDMARKS * 3 // 4] + plain[: LANDMARKS // 4]
    row, code, weight = features(marks)
    used, column = np.unique(code, return_inverse=True)  # only groups that landmarks hold matter
    dense = np.zeros((len(marks), len(used) + 1), np.float32)
    np.add.at(dense, (row, column), weight)
    of = np.full(CLASSES**3, len(used))
    of[used] = np.arange(len(used))

    def seen(words: list[str]) -> np.ndarray:
        row, code, weight = features(words)
        return against(dense, (row, of[code], weight), len(words))

    root = np.linalg.cholesky(seen(marks) + 1e-3 * np.eye(len(marks)))
    words = toxic + plain
    y = np.repeat([1.0, -1.0], [len(toxic), len(plain)])
    cost = np.where(y > 0, TOXIC_COST / len(toxic), PLAIN_COST / max(1, len(plain)))
    w, bias = support_vectors(np.linalg.solve(root, seen(words).T).T, y, cost)
    table = np.zeros(CLASSES**3, np.float32)
    table[used] = (np.linalg.solve(root.T, w).astype(np.float32) @ dense)[:-1]
    return table, bias


def strongest_word(letters: Letters, table: np.ndarray, bias: float, rows: int) -> np.ndarray:
    """Greatest decision over the words of each text; texts without words get -1."""
    best = np.full(rows, -1.0)
    if len(letters.word):
        words = int(letters.word[-1]) + 1
        total, square = np.zeros(words), np.zeros(words)
        for at, code, weight in groups(letters):
            total += np.bincount(letters.word[at], table[code] * weight, words)
            square += np.bincount(letters.word[at], minlength=words) * weight**2
        first = np.flatnonzero(np.concatenate([[True], letters.word[1:] != letters.word[:-1]]))
        decision = np.where(square > 0, total / np.sqrt(np.maximum(square, 1e-9)) + bias, -1.0)
        np.maximum.at(best, letters.row[first], decision)
    return best


def decisions(docs: DataFrame, table: np.ndarray, bias: float) -> DataFrame:
    """Add ``decision``, that of the most toxic word, to rows with ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)  # CLASSES ** 3 numbers
    columns = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 18):
                found = strongest_word(find_letters(part.column("text")), shared.value, bias, len(part))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(found)], names=[*columns, "decision"])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(score, ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), "decision double"]))


@dataclass
class ToxicityModel:
    """Group weights and bias of the word decision, then slope and offset of the probability."""

    table: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score`` (0 to 1) instead of ``text``; empty and null texts have one, too."""
        chance = 1 / (1 + F.exp(-(F.col("decision") * self.slope + self.offset)))
        return decisions(docs, self.table, self.bias).withColumn("score", chance).drop("decision")


def fit_probability(decision: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and offset of a logistic curve through labelled decisions."""
    x, w = np.column_stack([decision, np.ones(len(decision))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + 0.01 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return max(0.0, float(w[0])), float(w[1])


def unlike_texts(rows: DataFrame, passes: int = 4) -> DataFrame:
    """``doc_id`` of texts of which few are alike, or all words of a copied text would seem to tell its label.

    Each pass keeps one of the texts whose smallest shingle, by a hash of its own, is the same.
    """

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, _, shingle = find_shingles(find_words(part.column("text")))
                present, first = np.unique(row, return_index=True)
                least = [np.minimum.reduceat(mix(shingle + np.uint64(k)), first).view(np.int64) if len(first) else np.zeros(0, np.int64) for k in range(passes)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(present)), *map(pa.array, least)], names=["doc_id", *(f"m{k}" for k in range(passes))])

    left = saved(rows.select("doc_id", "text").mapInArrow(smallest, "doc_id long, " + ", ".join(f"m{k} long" for k in range(passes))), "smallest")
    for k in range(passes):
        left = left.groupBy(f"m{k}").agg(F.min(F.struct(*left.columns)).alias("one")).select("one.*")
    return left.select("doc_id")


def fit_toxicity(labelled: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on rows with ``text`` and ``toxic`` (0 or 1), on ``sample`` rows at most.

    Without toxic rows, or without words that tell them, every score is the share of toxic rows.
    """
    rows = labelled.where("toxic in (0, 1)").select(F.xxhash64("text").alias("doc_id"), "text", F.col("toxic").cast("int").alias("toxic"))
    some = min(1.0, sample / max(1, rows.count()))
    rows = saved(rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < some * 1_000_000), "labelled")
    rows = saved(rows.join(unlike_texts(rows), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "labelled")
    n, toxic_rows = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    none = np.zeros(CLASSES**3, np.float32)
    share = (toxic_rows + 0.5) / (n + 1)
    nothing = ToxicityModel(none, 0.0, 0.0, math.log(share / (1 - share)))
    if not 0 < toxic_rows < n:
        return nothing
    word = F.explode(F.array_distinct(F.split(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[\p{Punct}]+", ""), r"[\x20\x09-\x0D]+")))
    words = rows.repartition(32).select("toxic", word.alias("word")).where(F.length("word") >= 3).groupBy("word").agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
    words = saved(words, "words")
    # how surprising the word's share of toxic documents is, as a likelihood ratio
    rate = F.col("t") / F.col("n")
    part = lambda k, share, base: F.when(k > 0, k * F.log(share / base)).otherwise(0.0)
    surprise = part(F.col("t"), rate, toxic_rows / n) + part(F.col("n") - F.col("t"), 1 - rate, 1 - toxic_rows / n)
    telling = (rate > max(0.5, 2 * toxic_rows / n)) & (surprise > math.log(max(2, words.count())))
    toxic = [r["word"] for r in words.where(telling).orderBy(surprise.desc(), "word").limit(TOXIC_WORDS).collect()]
    if not toxic:
        return nothing
    clean = words.where("t = 0 or t / n < 0.3")
    plain = [r["word"] for r in clean.orderBy(F.desc("n"), "word").limit(PLAIN_WORDS).collect()]
    table, bias = fit_group_weights(toxic, plain)
    for _ in range(2):
        close = decisions(clean.select("word", F.col("word").alias("text")), table, bias)
        plain += [r["word"] for r in close.orderBy(F.desc("decision"), "word").limit(PLAIN_WORDS).collect()]
        table, bias = fit_group_weights(toxic, list(dict.fromkeys(plain)))
    judged = decisions(rows, table, bias).select("decision", "toxic").toPandas()  # ``sample`` rows at most
    return ToxicityModel(table, bias, *fit_probability(judged["decision"].to_numpy(), judged["toxic"].to_numpy()))


def held_out() -> Column:
    """One document in five is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def labelled_documents(docs: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    return docs.where(~held_out()).select("doc_id", "text").join(labels, "doc_id")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four in five."""
    docs = read_documents(spark, root)
    scored = fit_toxicity(labelled_documents(docs, spark, root)).score(docs.select("doc_id", "text"))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
