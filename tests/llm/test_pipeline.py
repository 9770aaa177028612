"""Each stage of the corpus pipeline does its part on what the one before has left."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tablesync.llm import staging


def test_stages_hand_on_what_they_keep(spark, tmp_path, prose):
    """The insults are words made up for the test."""
    rng, insults = random.Random(1), ["qworbel", "zkrantig", "vhupstok"]
    texts = [prose(s, 160) for s in range(400)]
    for words in texts[:80]:
        words[rng.randrange(160)] = rng.choice(insults)
    texts[100], texts[101] = list(texts[102]), [*texts[102][:80], "other", *texts[102][81:]]  # an exact and a near copy
    texts[110][40:110] = texts[120][40:110]  # a passage of 70 words
    rows = [(k, " ".join(words), "en", "abcd"[k % 4], 0) for k, words in enumerate(texts)] + [(900, None, None, None, None), (901, "", "en", "a", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k < 80)) for k in range(0, 400)], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_path}/labels.parquet")

    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = docs.collect()
    ids = {name: {r["doc_id"] for r in found} for name, found in seen.items()}
    assert len(ids["toxicity"] & set(range(80))) <= 4 and len(set(range(80, 400)) - ids["toxicity"]) <= 4
    copies = {100, 101, 102} & ids["toxicity"]
    assert len(copies & ids["near_duplicates"]) == 1 and len(ids["toxicity"] - ids["near_duplicates"]) <= len(copies)
    kept = {r["doc_id"]: r["text"] for r in seen["repeated_passages"]}
    assert len((kept[110] + " " + kept[120]).split()) <= 320 - 60
    assert all(list(r.asDict()) == columns for name in list(seen)[:-1] for r in seen[name][:3])
    assert ids["source_mix"] <= ids["repeated_passages"] and ids["packing"] == ids["source_mix"]

    before = set(staging.written)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == len(seen["packing"])
    assert len(set(staging.written) - before) <= 2 and all(os.path.isdir(p.removeprefix("file:")) for p in set(staging.written) - before)
