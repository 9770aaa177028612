"""Quality, toxicity, relevance and nearest neighbours: exact counts, held-out accuracy, recall."""

import random
import re
from collections import Counter

import numpy as np

from tablesync.llm import relevance
from tablesync.llm.nearest import nearest
from tablesync.llm.quality import judge_quality
from tablesync.llm.relevance import cross_entropy_difference
from tablesync.llm.toxicity import fit_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_and_verdicts(documents, odd_documents, prose):
    fine = [" ".join(w + "." * (k % 12 == 0) for k, w in enumerate(prose(s, 120))) for s in range(60)]
    junk = [" ".join(w + "###" for w in prose(s, 120)) for s in range(60, 70)] + ["\n".join(["the same line again"] * 40)] * 5
    rows = [*enumerate(fine + junk), *((r["doc_id"], r["text"]) for r in odd_documents.where("doc_id is not null").collect())]
    rows = [(k, text) for k, (_, text) in enumerate(rows)]
    got = {r["doc_id"]: r for r in judge_quality(documents(rows)).collect()}
    for k, text in rows:
        r = got[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(text)
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
    assert all(got[k]["kept"] for k in range(60)) and not any(got[k]["kept"] for k in range(60, 75))
    assert judge_quality(documents([(1, "x")]).limit(0)).count() == 0


def test_short_and_repetitive_documents_do_not_hide_symbols(documents, prose):
    fine = [" ".join(w + "." * (k % 12 == 0) for k, w in enumerate(prose(s, 120))) for s in range(80)]
    short = [" ".join(prose(s, 9)) for s in range(100, 160)]
    repetitive = ["\n".join([" ".join(prose(s, 6))] * 30) for s in range(200, 260)]
    ridden = [" ".join(w + "$#$#$" for w in prose(s, 120)) for s in range(300, 312)]
    got = {r["doc_id"]: r for r in judge_quality(documents(list(enumerate(fine + short + repetitive + ridden)))).collect()}
    assert all(got[k]["kept"] for k in range(80)) and not any(got[k]["kept"] for k in range(80, 212))
    assert not any(got[k]["base_failed"] for k in range(200, 212))


def test_toxicity_finds_altered_insults(documents, odd_documents, prose):
    """The insults are made-up words; held-out ones have characters put in or spaced out."""
    insults, rng = ["qworbel", "zkrantig", "vhupstok"], random.Random(1)
    texts = [prose(s, 60) for s in range(300)]
    for words in texts[:90]:
        words[rng.randrange(60)] = rng.choice(insults)
    labelled = documents([(k, " ".join(words)) for k, words in enumerate(texts)]).selectExpr("text", "int(doc_id < 90) as toxic")
    model = fit_toxicity(labelled)
    fresh = [prose(s, 60) for s in range(1000, 1060)]
    for k, altered in enumerate(["qwor.bel", "qworrbel", "ZKRANTIG!", "zkraxntig", "vhup*stok", "v h u p s t o k"]):
        fresh[k][10] = altered
    scores = {r["doc_id"]: r["score"] for r in model.score(documents([(k, " ".join(w)) for k, w in enumerate(fresh)]).select("doc_id", "text")).collect()}
    assert all(scores[k] >= 0.5 for k in range(6)) and all(scores[k] < 0.5 for k in range(6, 60))
    assert all(0 <= r["score"] <= 1 for r in model.score(odd_documents.select("doc_id", "text")).collect())
    assert fit_toxicity(labelled.limit(0)).score(odd_documents.select("doc_id", "text")).count() == 11


def test_relevance_orders_unseen_documents(documents, odd_documents):
    """Two made-up styles draw on the same words, each with pairs of its own."""
    words, rng = [f"w{k}" for k in range(60)], random.Random(2)

    def write(step):
        at, out = rng.randrange(60), []
        for _ in range(80):
            out.append(words[at])
            at = (at + step) % 60 if rng.random() < 0.8 else rng.randrange(60)
        return " ".join(out)

    rows = [(k, write(1 if k % 2 else 7)) for k in range(200)]
    docs = documents(rows).selectExpr("*", "doc_id % 2 = 1 and doc_id < 100 as target").where("doc_id < 160 or doc_id % 2 >= 0")
    got = {r["doc_id"]: r["difference"] for r in cross_entropy_difference(docs).collect()}
    unseen = range(100, 200)
    assert max(got[k] for k in unseen if k % 2) < min(got[k] for k in unseen if not k % 2)
    odd = cross_entropy_difference(odd_documents.selectExpr("*", "doc_id = 5 as target")).collect()
    assert len(odd) == 11 and all(r["difference"] == 0 for r in odd if r["n_words"] == 0)


def test_relevance_counts_each_word_and_pair_on_its_own(documents, monkeypatch):
    """30,000 made-up words: few enough to count here, too many to share a table of fixed size."""
    monkeypatch.setattr(relevance, "BUCKET", 1 << 17)
    rng = random.Random(6)
    texts = [[f"w{int(30_000 * rng.random() ** 2)}" for _ in range(300)] for _ in range(300)]
    docs = documents([(k, " ".join(words)) for k, words in enumerate(texts)]).selectExpr("*", "doc_id % 3 = 0 as target").repartition(3)
    got = {r["doc_id"]: (r["background_loss"], r["target_loss"]) for r in cross_entropy_difference(docs).collect()}
    count = lambda words: (Counter(words), Counter([None, *words[:-1]]), Counter(zip([None, *words[:-1]], words)))
    each, model = [count(words) for words in texts], [[Counter() for _ in range(3)] for _ in range(2)]
    for k, found in enumerate(each):
        for total, own in zip(model[k % 3 == 0], found):
            total.update(own)
    vocabulary = len({w for words in texts for w in words})
    for k, words in enumerate(texts):
        for side in (0, 1):
            loss, size = 0.0, sum(model[side][0].values()) + 0.5 * vocabulary
            for before, word in zip([None, *words[:-1]], words):
                w, b, p = (total[x] - (own[x] if side == (k % 3 == 0) else 0) for total, own, x in zip(model[side], each[k], (word, before, (before, word))))
                alone = (w + 0.5) / size
                loss -= np.log(0.6 * p / b + 0.4 * alone if b else alone)
            assert abs(got[k][side] - loss / len(words)) < 1e-9


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 8)) * rng.uniform(0.5, 2, (1500, 1))
    points[100:140] = points[100]  # ties
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, [1.0, None] + [0.0] * 6), (9004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = nearest(vectors, vectors.where("id % 20 = 0"), 10).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["id"])
        assert abs(r["score"] - points[r["query_id"]] @ points[r["id"]]) < 1e-9
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, ids in found.items():
        scores = np.array([float((points[q] * p).sum()) for p in points])
        scores[q] = -np.inf
        hits += len(set(np.lexsort([np.arange(1500), -scores])[:10]) & set(ids))
    assert hits >= 0.9 * 10 * len(found)
    assert nearest(vectors.limit(0), vectors, 10).count() == 0


def test_queries_of_a_small_far_group_find_enough_neighbours(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 8))
    points[:10] = 1000 + rng.normal(size=(10, 8)) / 100
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "id long, vector array<double>")
    found = Counter(r["query_id"] for r in nearest(vectors, vectors.where("id < 10"), 20).collect())
    assert found == {k: 20 for k in range(10)}
