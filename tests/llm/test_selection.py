"""Exact copies, resampling and token alignment against plain loops over small rows."""

import hashlib
import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest

from tablesync.llm.alignment import BYTE_LEVEL, PIECES, align, aligned_tokens, alignment_counts, byte_level_tokenizer, piece_tokenizer
from tablesync.llm.copies import HEAD, HEAD_SIZE, Trie, distinct_texts, exact_copies
from tablesync.llm.resampling import resample, sort_ranks


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, PIECES)]


# --- exact copies -------------------------------------------------------------------------------

def test_exact_copies_keep_one_row_of_each_text(odd_documents):
    rows = [(r["doc_id"], r["text"] or "") for r in odd_documents.collect()]
    got = exact_copies(odd_documents).collect()
    assert Counter((r["doc_id"], r["text_sha256"]) for r in got) == Counter((d, hashlib.sha256(t.encode()).hexdigest()) for d, t in rows)
    groups = defaultdict(list)
    for d, t in rows:
        groups[hashlib.sha256(t.encode()).hexdigest()].append(d)
    for r in got:
        ids = groups[r["text_sha256"]]
        assert r["group_size"] == len(ids) and r["keep_id"] == max((d for d in ids if d is not None), default=None)
    assert Counter(r["text_sha256"] for r in got if r["kept"]) == Counter(list(groups))
    assert {r["keep_id"] for r in exact_copies(odd_documents, keep="smallest").collect() if r["group_size"] == 4} == {5}
    assert exact_copies(odd_documents.limit(0)).count() == 0


def test_trie_tells_strings_apart_at_any_byte():
    texts = [a + bytes([k]) + b for a in (b"", b"same" * 50) for k in (0, 1, 255) for b in (b"x", b"tail" * 30)] * 3
    trie = Trie(max)
    for k, text in enumerate(texts):
        trie.add(struct.pack(HEAD, len(text), 7) + text, k)  # one hash for all
    found = {t.string[HEAD_SIZE :]: (t.best, t.rows) for t in trie.take(trie.root)}
    assert found == {text: (24 + k, 3) for k, text in enumerate(texts[:12])} and trie.held == 0


def test_a_full_trie_writes_out_finished_subtrees_only():
    rows = sorted((len(t), zlib.crc32(t), t, k) for k, t in enumerate([b"%d" % (k % 90) * 40 for k in range(900)]))
    lists = list(distinct_texts(((t, h, k, 1) for _, h, t, k in rows), max, room=1000))
    found = [(t.string[HEAD_SIZE :], t.best, t.rows) for part in lists for t in part]
    assert len(lists) > 5 and len(found) == 90 and all(n == 10 for _, _, n in found)
    assert all(best == max(k for _, _, t, k in rows if t == text) for text, best, _ in found)


# --- resampling ---------------------------------------------------------------------------------

def words_of(text):
    small = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def buckets_of(text):
    w = words_of(text)
    return [zlib.crc32(x.encode()) % 10000 for x in [*w, *map(" ".join, zip(w, w[1:]))]]


def test_resampling_equals_a_plain_loop(documents, odd_documents, prose, spark):
    rows = [(k, " ".join(prose(k % 150, 15 + k % 40)).replace("ba", "BÄ-") + "9" * (k % 200), "web") for k in range(400)]
    docs = documents(rows).unionByName(odd_documents)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    target = [" ".join(prose(k, 30)) for k in range(5)] + [None, ""]
    own, wanted = (Counter(b for t in texts for b in buckets_of(t)) for texts in ([t for _, t in rows], target))
    own_size, target_size = sum(own.values()) + 10000, sum(wanted.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * own_size / ((own[b] + 1) * target_size)))
    expected = []
    for doc_id, text in rows:
        found = buckets_of(text)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found)) // len(found) if found else 0
        expected.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words_of(text)) >= 20))
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(e[:4] for e in expected)
    order = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], -math.inf if e[0] is None else e[0]))
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(order) * 25 // 100 + 1))
    assert [(r["doc_id"], r["score"]) for r in drawn] == [(e[0], e[3]) for e in order[: len(drawn)]]
    assert resample(docs.limit(0), docs).count() == 0


def test_ranks_are_exact_over_many_segments(spark, tmp_path):
    path = str(tmp_path / "scored")
    spark.range(60_000).selectExpr("(id * 7919) % 60000 AS doc_id", "CAST(id % 13 AS long) AS score").repartition(7).write.parquet(path)
    got = sort_ranks(spark.read.parquet(path)).collect()
    order = sorted(got, key=lambda r: (-r["score"], r["doc_id"]))
    assert [r["rank"] for r in order] == list(range(1, 60_001))


# --- alignment ----------------------------------------------------------------------------------

def plain_alignment(text, first, second):
    """Tokens of a text, their links and their groups, byte by byte."""
    a, b = (t.encode([text])[0] if text else [] for t in (first, second))
    whole = [b"".join(t.pieces[k] for k in ids) for t, ids in ((first, a), (second, b))]
    if not text or whole != [(" " + text).encode()] * 2:
        return [], [], [], []
    over_a, over_b = ([k for k, i in enumerate(ids) for _ in t.pieces[i]] for t, ids in ((first, a), (second, b)))
    links = sorted(set(zip(over_a, over_b)))
    groups, now = [], ([], [])
    for k, (i, j) in enumerate(zip(over_a, over_b)):
        end_a, end_b = (k + 1 == len(o) or o[k + 1] != o[k] for o in (over_a, over_b))
        if end_a:
            now[0].append(a[i])
        if end_b:
            now[1].append(b[j])
        if end_a and end_b:
            groups.append(now)
            now = ([], [])
    return a, b, links, groups


def test_alignment_equals_a_plain_loop(odd_documents, documents, vocabularies, prose):
    first, second = byte_level_tokenizer(vocabularies[0]), piece_tokenizer(vocabularies[1])
    odd = ["héllo wörld 漢字 🙂🙂", "a\tb\n\n  c   ", "<|endoftext|> <s> </s>", "▁ is a mark", " starts with blanks", "don't", " ".join(prose(5, 300))]
    docs = documents([(100 + k, t) for k, t in enumerate(odd)]).unionByName(odd_documents)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    plain = [(d, *plain_alignment(t, first, second)) for d, t in rows]
    counts = Counter(p for _, a, b, links, _ in plain for p in {(a[i], b[j]) for i, j in links})
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    expected = []
    for doc_id, a, b, links, groups in plain:
        pairs = [(a[i], b[j]) for i, j in links]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        expected.append((
            doc_id, len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs),
            hashlib.sha256(text.encode()).hexdigest() if text else "", sum(len(x) * len(y) for x, y in groups),
        ))
    got = alignment_counts(docs, *vocabularies)
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    assert sum(e[1] == 0 for e in expected) == 3  # null, empty, and the mark that reads as a space
    assert alignment_counts(docs.limit(0), *vocabularies).count() == 0
    for r in aligned_tokens(docs.where("doc_id >= 100"), *vocabularies).collect():
        _, a, b, links, groups = next(p for p in plain if p[0] == r["doc_id"])
        assert (r["a"], r["b"]) == (a, b)
        assert [(i, j) for i, (f, l) in enumerate(zip(r["first_b"], r["last_b"])) for j in range(f, l + 1)] == links
        assert [sum(g == k for g in r["a_group"]) for k in range(len(groups))] == [len(x) for x, _ in groups]
        assert [sum(g == k for g in r["b_group"]) for k in range(len(groups))] == [len(y) for _, y in groups]


def test_a_million_blanks_are_encoded(vocabularies):
    first, second = byte_level_tokenizer(vocabularies[0]), piece_tokenizer(vocabularies[1])
    found = align([" " * 1_000_000, "x"], first, second)
    assert found.a_ends[0] > 0 or found.b_ends[0] == 0
    assert len(found.a) >= 1
