import random

import pytest
from pyspark.sql import functions as F

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


@pytest.fixture(scope="session")
def prose():
    """Invented words, the same for the same seed."""

    def write(seed: int, words: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)]

    return write


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table from (doc_id, text) or (doc_id, text, source), with columns whose names could clash."""

    def build(rows):
        full = [(*row, "web")[:3] for row in rows]
        df = spark.createDataFrame(full, "doc_id long, text string, source string")
        return df.withColumns({"lang": F.lit("en"), "n_chars": F.length("text").cast("long"), "score": F.lit(1), "copies": F.lit("x"), "spans": F.lit(None).cast("int"), "shard": F.lit(0)})

    return build


@pytest.fixture(scope="session")
def odd_documents(documents, prose):
    """Nulls, empty and blank texts, one very long text, ties and repeated rows."""
    long = " ".join(prose(1, 60_000))
    some = " ".join(prose(2, 80))
    return documents([(1, None), (2, ""), (3, " \n\t "), (4, long), (5, some), (5, some), (6, some), (None, some), (7, "word", None), (8, "a b", None), (9, "é ñ ß 漢字")])
