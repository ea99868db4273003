"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "an be co du el fa gi ho in ju ké lo mü no or pa qu ré st ti".split()


def prose(seed: int, n: int) -> str:
    """Invented words, the same for equal seeds."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(n))


def document_texts() -> list[str | None]:
    base, shared = prose(1, 120).split(), prose(2, 60)
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 120, 10)]
    spread = [f"{prose(seed, 40)} {shared}\t{prose(seed + 50, 30)}" for seed in range(10, 16)]
    odd = [None, None, "", " \n\t ", "one", "One", "two words", "\x1f \x85   ÉÀ É", "#$% || <>", "a\nb\na\n\na\n b"]
    repeats = [shared, shared, prose(3, 9) + " " + prose(3, 9), "x " * 300, prose(4, 5000), f"{prose(5, 10)}\n" * 12]
    return [*odd, " ".join(base), " ".join(base), " ".join(base).upper(), *near, *spread, *repeats]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return document_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents in four partitions, with extra columns named like internal ones."""
    rows = [(i * 7, text, "x", i, None, 1.5) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, slot string, shard int, fingerprint string, start double"
    return spark.createDataFrame(rows, schema).repartition(4, "doc_id")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
