"""Word vectors: repeatable in any order of rows, whole, and near for words used alike."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ironyml.operators.embedding import _sigmoid, _SkipGram, _surroundings
from ironyml.operators.features import tokenize, word2vec_features, word2vec_stage


def _vectors(model) -> dict:
    return {r["word"]: r["vector"].toArray() for r in model.getVectors().collect()}


def _texts(n: int) -> list[str]:
    """Sentences invented for the test: two topics whose words never mix."""
    rng = random.Random(5)
    topics = ["cat dog bird fish horse".split(), "red green blue white black".split()]
    return [" ".join(rng.choices(topics[i % 2], k=8)) for i in range(n)]


def test_vectors_do_not_depend_on_the_order_of_rows(spark):
    texts = _texts(600) + ["same text again"] * 300
    tables = []
    for seed, parts in ((1, 3), (2, 7)):
        rows = [(i, t) for i, t in enumerate(texts)]
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, "comment_id long, comment string").repartition(parts)
        tables.append(sorted(tuple(r) for r in word2vec_features(df).collect()))
    assert tables[0] == tables[1]
    by_text = {}
    for comment_id, vector in tables[0]:
        assert by_text.setdefault(texts[comment_id], vector) == vector


def test_words_used_alike_get_like_vectors(spark):
    df = spark.createDataFrame([(t,) for t in _texts(12_000)], "comment string")
    vectors = _vectors(word2vec_stage().fit(tokenize(df)))
    unit = {w: v / np.linalg.norm(v) for w, v in vectors.items()}
    assert len(unit) == 10
    assert unit["cat"] @ unit["dog"] > unit["cat"] @ unit["red"] + 0.3
    assert unit["red"] @ unit["blue"] > unit["blue"] @ unit["fish"] + 0.3


def test_only_common_words_count_and_unknown_ones_thin_the_average(spark):
    df = spark.createDataFrame([(i, "yes") for i in range(5)] + [(5, "yes rare rare no"), (6, "rare"), (7, "")],
                               "comment_id long, comment string")
    got = {r[0]: np.array(r[1]) for r in word2vec_features(df).collect()}
    assert np.allclose(got[5], got[0] / 4) and np.abs(got[0]).sum() > 0
    assert not got[6].any() and not got[7].any()


def test_without_a_common_word_all_vectors_are_zero(spark):
    df = spark.createDataFrame([(1, "a b"), (2, "")], "comment_id long, comment string")
    for rows in (df, df.where(F.lit(False))):
        assert all(not any(r[1]) for r in word2vec_features(rows).collect())


def test_a_step_moves_each_word_by_its_neighbours_alone():
    window, n = 3, 75
    rng = np.random.default_rng(2)
    ids, text = rng.permutation(n), np.sort(rng.integers(0, 9, n))
    model = _SkipGram(np.ones(n, int), 8, window, 1, 0)
    model.outputs.vectors[:] = rng.random((n, 8), np.float32)
    word, near = model.inputs.vectors[ids].copy(), model.outputs.vectors[ids].copy()
    same = np.random.default_rng([1, 0])  # what the model draws next
    reach, drawn = same.integers(1, window + 1, n), (same.random(64) * n).astype(int)
    noise = model.outputs.vectors[drawn].copy()
    change = np.zeros_like(word)
    for a in range(n):
        pairs = [b for b in range(n) if b != a and abs(a - b) <= reach[a] and text[a] == text[b]]
        change[a] = sum((1 - _sigmoid(word[a] @ near[b])) * near[b] for b in pairs)
        change[a] -= len(pairs) * 5 / 64 * _sigmoid(noise @ word[a]) @ noise
    model.learn(ids, text, np.ones(n, np.float32))
    step = 0.05 * change / np.sqrt(1e-8 + np.square(change).mean(axis=1, keepdims=True))
    assert np.allclose(model.inputs.vectors[ids] - word, step, atol=1e-5)
    # Only blocks of words meet, not all words of a slice.
    assert _surroundings(256, window)[2].shape == (8, 32, 38)
