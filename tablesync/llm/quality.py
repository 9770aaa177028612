"""Quality filtering by weak supervision.

Simple rules look at each document and vote good or bad, or abstain.  No rule decides alone:
expectation-maximisation over all documents estimates how often each rule votes which way on good
and on bad documents, and a document's votes together give the probability that it is good.

Everything is computed with DataFrame functions.  The estimation works on the table of distinct
vote patterns, whose size depends on the number of rules and not on the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.staging import read_documents, saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
LEAST_WORDS = 50
#: Percentage of words in repeated three-word windows above which a document fails outright.
MOST_REPEATED = 50
GOOD, BAD = 1, -1


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it in a nested function."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more."""

    def covered(starts: Column) -> Column:
        to_next = lambda k: F.coalesce(F.get(starts, k + 1) - F.get(starts, k), F.lit(3))
        return F.aggregate(F.sequence(F.lit(0), F.size(starts) - 1), F.lit(0), lambda n, k: n + F.least(F.lit(3), to_next(k)))

    def repeats(ordered: Column) -> Column:
        same = lambda window, k: F.coalesce(F.get(ordered, k)["hash"] == window["hash"], F.lit(False))
        found = F.filter(ordered, lambda window, k: same(window, k - 1) | same(window, k + 1))
        return bound(F.array_sort(F.transform(found, lambda window: window["at"])), covered)

    def count(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(bound(ordered, repeats))

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return bound(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(bound(windows(w), count)))


def text_counts(docs: DataFrame) -> DataFrame:
    """The counts that the rules look at, one row per document; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(
        "doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    of = lambda pattern: F.regexp_count("text", F.lit(pattern)).cast("long")
    return texts.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        (F.length("text") - of(r"[\x20\x09-\x0D]")).cast("long").alias("word_chars"),
        of(SYMBOL).alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        of(r"\p{Lu}").alias("n_capitals"), of("[0-9]").alias("n_digits"), of("[.!?]").alias("n_stops"), of("!").alias("n_cries"),
    )


def rules() -> dict[str, Column]:
    """Each rule's vote on a row of counts: good, bad, or 0 to abstain."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def vote(bad: Column, good: Column | None = None) -> Column:
        found = F.when(bad, BAD)
        return (found if good is None else found.when(good, GOOD)).otherwise(0)

    return {
        "symbols": vote(F.col("n_symbols") / chars > 0.02),
        "capitals": vote(F.col("n_capitals") / chars > 0.3),
        "cries": vote(F.col("n_cries") / words > 0.1),
        "repeated_lines": vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) > 0.3),
        "repeated_words": vote(F.col("n_repeat_words") / words > 0.2, F.col("n_repeat_words") / words < 0.02),
        "digits": vote(F.col("n_digits") / chars > 0.2),
        "word_length": vote((chars / words < 3) | (chars / words > 12), (chars / words).between(4, 7)),
        "sentences": vote(F.col("n_stops") / words < 0.005, (F.col("n_stops") / words).between(0.02, 0.25)),
    }


def evidence(weights: dict[str, dict[int, float]], prior: float) -> Column:
    """Probability of a good document from its votes, as a logistic sum of one weight per vote."""
    total = F.lit(math.log(prior / (1 - prior)))
    for rule, by_vote in weights.items():
        total = total + F.when(F.col(rule) == GOOD, by_vote[GOOD]).when(F.col(rule) == BAD, by_vote[BAD]).otherwise(by_vote[0])
    return 1 / (1 + F.exp(-total))


def estimate_rules(votes: DataFrame, names: list[str], rounds: int = 30, start: float = 0.8) -> tuple[dict[str, dict[int, float]], float]:
    """Weights of each rule's votes and the share of good documents, by expectation-maximisation.

    Starts from rules that are right ``start`` of the time; one more vote per kind and class keeps
    unused votes harmless, and a vote never argues for the other side.
    """
    patterns = saved(votes.groupBy(*names).agg(F.count("*").alias("n")), "votes").coalesce(1)
    lean = math.log(start / (1 - start))
    weights, prior = {rule: {GOOD: lean, 0: 0.0, BAD: -lean} for rule in names}, start
    for _ in range(rounds):
        good = patterns.withColumn("good", F.col("n") * evidence(weights, prior))
        sums = [F.sum(x).alias(f"{x}") for x in ("n", "good")]
        for rule in names:
            for v in (GOOD, 0, BAD):
                sums += [F.sum(F.when(F.col(rule) == v, F.col(x)).otherwise(0)).alias(f"{rule} {v} {x}") for x in ("n", "good")]
        found = good.agg(*sums).first()
        if not found["n"]:
            break
        bad_all, before = found["n"] - found["good"], prior
        prior = (found["good"] + 1) / (found["n"] + 2)
        for rule in names:
            for v in (GOOD, 0, BAD):
                n, is_good = found[f"{rule} {v} n"], found[f"{rule} {v} good"]
                ratio = math.log((is_good + 1) / (found["good"] + 3)) - math.log((n - is_good + 1) / (bad_all + 3))
                weights[rule][v] = max(0.0, ratio) if v == GOOD else min(0.0, ratio) if v == BAD else ratio
        if abs(prior - before) < 1e-5:
            break
    return weights, prior


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Counts of each document, whether it fails the base rules, its ``p_good`` and the verdict ``kept``.

    One row per input row, repeated rows included; other columns are ignored and an empty table
    gives an empty result.  A document with fewer than 50 words, or mostly repeated ones, fails
    whatever the votes say; the rules are judged on the others, so that these failures do not pass for
    the one kind of bad document.
    """
    counts = saved(text_counts(docs), "counts")
    votes = rules()
    names = list(votes)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    voted = counts.withColumns(votes)
    weights, prior = estimate_rules(voted.where(~failed), names)
    return voted.select(
        *counts.columns, failed.alias("base_failed"), evidence(weights, prior).alias("p_good"),
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(read_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good",
    )
