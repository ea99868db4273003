"""Ranked search against scoring every document directly."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ironyml.llm import ranking

from .conftest import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def direct_ranking(docs: list[tuple], queries: dict, k: int) -> set[tuple]:
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, all_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    found = set()
    for key, asked in queries.items():
        scored = []
        for doc_id, counts in counted:
            long, score = 50 + 50 * counts.total() * n_docs // max(1, all_terms), 0
            for term in asked & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 20 * long))
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:k]):
            found.add((key, rank + 1, doc_id, -score))
    return found


@pytest.mark.parametrize("at_once", [100_000, 60])
def test_rankings_equal_direct_ones(spark, texts, at_once, monkeypatch):
    monkeypatch.setattr(ranking, "TERMS_AT_ONCE", at_once)
    pick = random.Random(8)
    common = prose(77, 30).split()
    many = [" ".join(pick.choices(common, k=pick.randint(1, 40)) + prose(i, 10).split()) for i in range(1500)]
    docs = [(None, common[0]), (None, common[1]), (2**60 + 1, common[2]), (2**60 + 1, common[2]), *enumerate([*texts, *many])]
    asked = [(1, " ".join(common[:9])), (2, f"{many[5]} {many[900]}"), (3, "nowhere"), (4, None), (5, " ".join(common).upper())]
    asked += [(6, texts[10]), (6, common[3]), (None, "x a-b ÉÀ"), (8, "")]
    queries = {}
    for key, text in asked:
        queries[key] = queries.get(key, set()) | {*terms_of(text)}
    table = spark.createDataFrame([(*doc, 0) for doc in docs], "doc_id long, text string, score int").repartition(3)
    questions = spark.createDataFrame([(*query, 0) for query in asked], "item_id int, text string, doc_id int")
    found = ranking.rank_documents(table, questions, k=20)
    assert {tuple(row) for row in found.collect()} == direct_ranking(docs, queries, 20)
    assert found.count() > 80
    assert ranking.rank_documents(table.where("false"), questions).count() == 0
    assert ranking.rank_documents(table, questions.where("false")).count() == 0


def test_blocks_below_the_score_are_skipped_and_no_others():
    import numpy as np

    pick = np.random.default_rng(4)
    lengths = pick.integers(1, 20, 600)
    columns = np.concatenate([np.sort(pick.choice(50, n, replace=False)) for n in lengths])
    docs = ranking.Rows(np.cumsum(lengths) - lengths, lengths, columns, pick.integers(1, 1000, len(columns)))
    index = ranking.BlockIndex(docs, np.arange(50))
    weights = np.where(np.arange(50) < 6, pick.integers(1, 9, 50), 0)
    scores = docs.sums(np.arange(600), weights)
    least = int(np.sort(scores)[-20])
    found = index.candidates(np.arange(6), weights, least)
    assert {*np.flatnonzero(scores >= least)} <= {*found} and len(found) < (scores > 0).sum()
