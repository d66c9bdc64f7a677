"""Small made-up documents: copies, near copies, shared passages, nulls, repeated rows and odd texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, score string, copies string, n_words string, piece string"


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    rng = random.Random(5)
    passage = prose(rng, 45)
    long = prose(rng, 400)
    texts = [prose(rng, rng.randint(30, 200)) for _ in range(40)]
    texts += [f"{prose(rng, 12)} {passage} {prose(rng, 9)}" for _ in range(12)]
    texts += [long, long, long.replace(long.split()[200], "Other", 1), long.upper(), f"{long}\n{long}"]
    texts += [None, None, "", " \t\n", "one", "two words", "a " * 900, "x" * 3000, "12345 &&& 678", "ü ß é Ωmega \x1f     end"]
    texts += ["\n".join(["same line again here"] * 30), prose(rng, 30000)]
    made = [(i, t, ("en", "de", None)[i % 3], (None, "a", "b", "a", "a")[i % 5], None, "x", "x", "x", "x", "x") for i, t in enumerate(texts)]
    return made + made[41:43] + [(None, passage, "en", "a", 1, "x", "x", "x", "x", "x")]


@pytest.fixture(scope="package")  # let go before any other tests stop the session
def docs(spark, rows):
    made = spark.createDataFrame(rows, SCHEMA).repartition(5).cache()
    yield made
    made.unpersist()


@pytest.fixture(scope="package")
def none(docs):
    return docs.limit(0)
