"""Mixing, sharding and packing: targets, balance and exact round trips."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablesync.llm.mixing import apply_mix, mix_sources
from tablesync.llm.packing import VOCABULARY, pack_documents, plan_sequences
from tablesync.llm.sharding import shard_rows


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_mix_meets_each_source_target(documents, prose):
    rows = [(k, " ".join(prose(k, 20 + k % 90)), "abcd"[k % 4]) for k in range(600)]
    got = mix_sources(documents(rows)).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 2 and r["source_size"] > 0
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert target["a"] == 2 * size["a"] and target["d"] == 2 * size["d"]  # weights 5, 2, 1, 5: both are full
    assert target["b"] == pytest.approx(2 * target["c"])
    for s in "abcd":
        assert abs(taken[s] - target[s]) < 60
    again = mix_sources(documents(rows[::-1])).collect()
    assert {(r["doc_id"], r["copies"]) for r in got} == {(r["doc_id"], r["copies"]) for r in again}


def test_mixed_rows_keep_their_columns(odd_documents):
    mixed = apply_mix(odd_documents)
    assert mixed.columns == odd_documents.columns
    copies = {(r["doc_id"], r["row_hash"]): r["copies"] for r in mix_sources(odd_documents).collect()}
    assert len(copies) == 10 and all(0 <= c <= 2 for c in copies.values())
    assert mixed.count() == sum(r["copies"] for r in mix_sources(odd_documents).collect())


def test_shards_are_even_and_move_little(documents, odd_documents):
    docs = documents([(k, str(k)) for k in range(2000)]).select("doc_id", "text")
    place = {n: {r["doc_id"]: r["shard"] for r in shard_rows(docs, shards=n).collect()} for n in (16, 17)}
    assert set(Counter(place[16].values()).values()) == {125}
    assert max(Counter(place[17].values()).values()) - min(Counter(place[17].values()).values()) == 1
    assert sum(place[16][k] != place[17][k] for k in place[16]) < 700  # dealing anew would move about 1880
    slots = defaultdict(list)
    for r in shard_rows(odd_documents.select("doc_id", "text"), shards=3).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 11


def test_plans_hold_every_piece_in_few_sequences():
    rng = np.random.default_rng(1)
    counts = Counter(np.minimum(2048, rng.lognormal(6, 1, 20_000).astype(int) + 1).tolist())
    plan = plan_sequences(counts)
    held = Counter()
    for pieces, times in plan.items():
        assert sum(pieces) <= 2048
        for p in pieces:
            held[p] += times
    assert held == counts
    assert sum(plan.values()) <= 1.001 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_packed_documents_round_trip(odd_documents, vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {r["doc_id"]: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0] for r in odd_documents.collect()}
    rows = pack_documents(odd_documents, vocabulary).collect()
    used = defaultdict(list)
    for r in rows:
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(piece) == r["length"] and zlib.crc32(np.array(piece, "<u4").tobytes()) == r["ids_crc32"]
        assert len(ids[r["doc_id"]]) <= 2048 and r["piece"] == 0 or r["piece"] == 0 or r["length"] == 2048
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r["length"] for r in rows) == sum(len(ids[r["doc_id"]]) for r in odd_documents.collect())


def test_millions_of_blanks_are_packed(documents, vocabulary):
    rows = pack_documents(documents([(1, " " * 3_000_000), (2, "x")]), vocabulary).collect()
    assert sum(r["length"] for r in rows if r["doc_id"] == 1) > 1000 and sum(r["doc_id"] == 2 for r in rows) == 1


def test_empty_tables(documents, vocabulary):
    none = documents([(1, "x")]).limit(0)
    assert mix_sources(none).count() == shard_rows(none.select("doc_id")).count() == pack_documents(none, vocabulary).count() == 0
