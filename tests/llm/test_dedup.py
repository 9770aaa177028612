"""Near-duplicate classes, repeated passages and exact repeats against plain Python."""

import random
from collections import Counter

import numpy as np
import pytest

from tablesync.llm import neardup
from tablesync.llm.neardup import bag_signatures, near_duplicate_classes
from tablesync.llm.repeats import remove_repeats
from tablesync.llm.suffixes import common_prefixes, suffix_array


def test_signatures_agree_as_often_as_bags_are_alike():
    rng = np.random.default_rng(3)
    item = rng.integers(0, 2**42, 60).astype(np.uint64)
    a, b = rng.integers(1, 9, 60), rng.integers(1, 9, 60)
    alike = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    both = bag_signatures(np.repeat([0, 1], 60), np.concatenate([item, item]), np.concatenate([a, b]), 2, 4096)
    assert abs((both[0] == both[1]).mean() - alike) < 0.04


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)) if words)


def test_classes_equal_all_pairs_compared(documents, prose):
    rng, rows = random.Random(5), []
    for k in range(40):
        words = prose(k, rng.randint(30, 200))
        rows.append((len(rows), " ".join(words)))
        for _ in range(rng.randint(0, 4)):  # copies with up to a few words changed
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    root = {i: i for i, _ in rows}
    find = lambda i: i if root[i] == i else find(root[i])
    bags = {i: bag(t) for i, t in rows}
    for i in bags:
        for j in range(i):
            shared = sum((bags[i] & bags[j]).values())
            if shared >= 0.8 * (sum(bags[i].values()) + sum(bags[j].values()) - shared):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(rows)).collect()}
    assert got == {i: find(i) for i in root}


def test_pairs_inside_a_large_family_are_found(documents, prose):
    """Texts on one template are under 0.8 alike, but each has a twin that differs in one word."""
    template, rows = prose(300, 100), []
    for k in range(200):
        words = list(template)
        words[10 + k % 75 : 19 + k % 75] = prose(400 + k, 9)
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words[:-1], "twin"]))]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(rows)).collect()}
    assert got == {k: k - k % 2 for k in range(400)}


def test_large_families_need_few_comparisons(documents, prose, monkeypatch):
    """Copies of a template with two words changed each: about 0.8 alike, so that no single text is like all others."""
    rng, compared, plain = random.Random(8), [], neardup.similar_pairs
    monkeypatch.setattr(neardup, "similar_pairs", lambda texts, pairs, similarity: compared.append(pairs.count()) or plain(texts, pairs, similarity))
    template, rows = prose(300, 120), [(0, " ".join(prose(300, 120)))]
    for k in range(1, 600):
        words = list(template)
        for at in rng.sample(range(120), rng.choice((2, 2, 2, 3))):
            words[at] = f"changed{k}"
        rows.append((k, " ".join(words)))
    bags = {i: bag(t) for i, t in rows}
    alike = lambda a, b: (n := sum((a & b).values())) >= 0.8 * (a.total() + b.total() - n)
    linked = {i for i, b in bags.items() if alike(b, bags[0])}
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(rows)).collect()}
    assert len(linked) > 400 and all(got[i] == 0 for i in linked)
    assert sum(compared[1:]) < 10 * len(rows)


def test_classes_of_odd_rows(odd_documents):
    got = Counter((r["doc_id"], r["class_id"], r["class_size"]) for r in near_duplicate_classes(odd_documents).collect())
    assert got == Counter({(1, 1, 2): 1, (2, 1, 2): 1, (3, 3, 1): 1, (4, 4, 1): 1, (5, 5, 4): 2, (6, 5, 4): 1, (None, 5, 4): 1, (7, 7, 1): 1, (8, 8, 1): 1, (9, 9, 1): 1})


def test_suffix_arrays_and_prefixes():
    rng = np.random.default_rng(0)
    for n in (1, 2, 5, 40, 150):
        for symbols in (1, 2, 9):
            text = rng.integers(1, symbols + 1, n).astype(np.uint8)
            raw, order = bytes(text), suffix_array(text, 200)
            assert order.tolist() == sorted(range(n), key=lambda i: raw[i:])
            shared = common_prefixes(text, order, 200)
            for k in range(1, n):
                a, b = raw[order[k - 1] :], raw[order[k] :]
                assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def without_repeats(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return out


def test_exact_repeats_equal_brute_force(documents, odd_documents, prose):
    shared = " ".join(prose(7, 50))
    texts = [" ".join(prose(k, 60)) + shared[k : 230 + 10 * k] + " ".join(prose(50 + k, 60)) for k in range(8)]
    texts += ["ab" * 300, shared[:210] * 2, "x" * 199, "é" * 150, None, ""]
    got = sorted(remove_repeats(documents(list(enumerate(texts)))).collect(), key=lambda r: r["doc_id"])
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got] == without_repeats(texts, 200)
    assert remove_repeats(odd_documents).count() == odd_documents.count()
