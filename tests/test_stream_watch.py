"""Frequent words in fixed space, and shifts of a subreddit's share, against direct counts."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ironyml.streaming import frequent, shifts
from ironyml.streaming.scoring import INCOMING_SCHEMA

NOW = dt.datetime(2020, 1, 1)


def _deliver(spark, texts: list, folder: str) -> None:
    rows = [(i, NOW, NOW, None, None, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, INCOMING_SCHEMA).write.parquet(folder)


@pytest.mark.parametrize("capacity", [20, 10_000])
def test_true_counts_lie_within_their_bounds(spark, scratch_dir, capacity):
    pick = random.Random(7)
    # Made-up texts: word i turns up about 1 / i times as often as word 1; a null, a blank, double spaces.
    words = [f"w{i}" for i in range(1, 400)]
    deliveries = [[" ".join(pick.choices(words, [1 / i for i in range(1, 400)], k=9)) for _ in range(150)]
                  for _ in range(3)]
    deliveries[1] += [None, "   ", "w1  w2 "]
    source, sink, checkpoint = (f"{scratch_dir}/{part}" for part in ("source", "sink", "checkpoint"))
    for i, texts in enumerate(deliveries):
        _deliver(spark, texts, f"{source}/{i}")
        frequent.run_frequent_words(spark, f"{source}/*", sink, checkpoint, capacity)
    frequent.run_frequent_words(spark, f"{source}/*", sink, checkpoint, capacity)  # nothing new
    true = Counter(w for texts in deliveries for t in texts if t and t.strip() for w in t.rstrip(" ").split(" "))
    total = sum(true.values())
    found = {r["word"]: r for r in frequent.current_frequent_words(spark, sink, 20).collect()}
    assert {w for w, n in true.items() if n * 20 > total} <= set(found)
    for word, row in found.items():
        assert row["n_low"] <= true[word] <= row["n_high"] and row["total"] == total
        assert row["n_high"] * 20 > total
        assert row["n_high"] - row["n_low"] <= (total / (capacity + 1) if capacity < len(true) else 0)
    assert frequent._counters(spark, sink).count() <= capacity + 1


def test_a_repeated_batch_counts_once_and_equal_counts_keep_the_total(spark, scratch_dir):
    texts = spark.createDataFrame([("a b c d",)], "text string")
    folded = frequent.fold_words(texts, frequent._counters(spark, f"{scratch_dir}/none"), capacity=2)
    assert [tuple(r) for r in folded.collect()] == [(None, 0, 1, 4)]
    for _ in range(2):
        folded.withColumn("batch_id", F.lit(0)).write.mode("append").partitionBy("batch_id").parquet(f"{scratch_dir}/sink")
    again = frequent.fold_words(texts.limit(1), frequent._counters(spark, f"{scratch_dir}/sink", 1), capacity=9)
    assert {r["word"]: (r["n"], r["taken_off"], r["total"]) for r in again.collect()} == {
        None: (0, 1, 8), **{w: (1, 1, 8) for w in "abcd"}}


def _direct(days: list[tuple]) -> tuple:
    n, s = sum(d[1] for d in days), sum(d[2] for d in days)
    if s in (0, n):
        return n, None, None, None, None, False
    best, n_d, s_d = None, 0, 0
    for day, texts, sarcastic in sorted(days):
        n_d, s_d = n_d + texts, s_d + sarcastic
        gap = abs(s_d * n - n_d * s)
        if best is None or gap > best[0]:
            best = gap, day, n_d, s_d
    strength = best[0] / n / math.sqrt(s * (n - s) / n)
    after = (s - best[3]) / (n - best[2]) if n > best[2] else None
    return n, best[1], strength, best[3] / best[2], after, strength > shifts.ALARM


def test_shifts_equal_a_direct_search(spark):
    pick = random.Random(2)
    day = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    # Made-up counts: one share jumps on day 15, one is steady, others are short, tied or one-sided.
    groups = {
        "jumps": [(d, 40, pick.randint(5, 9) + 15 * (i >= 15)) for i, d in enumerate(day)],
        "steady": [(d, 40, 10 + i % 2) for i, d in enumerate(day)],
        "tied": [(day[0], 2, 1), (day[1], 2, 0), (day[2], 2, 2), (day[3], 2, 1)],
        "one day": [(day[0], 5, 2)],
        "never": [(day[0], 5, 0), (day[1], 1, 0)],
        None: [(day[3], 3, 3), (day[1], 3, 0)],
    }
    rows = [(name, *r) for name, days in groups.items() for r in days]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "subreddit string, day date, n_texts long, n_sarcastic long")
    found = {r[0]: tuple(r)[1:] for r in shifts.find_shifts(df).collect()}
    assert set(found) == set(groups)
    for name, days in groups.items():
        for got, want in zip(found[name], _direct(days), strict=True):
            assert got == (pytest.approx(want) if isinstance(want, float) else want), name
    assert found["jumps"][1] == day[14] and found["jumps"][-1] and not found["steady"][-1]
