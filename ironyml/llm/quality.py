"""Judge text quality by weak supervision.

Simple rules look at each text and vote good or bad, or abstain.
Expectation-maximisation estimates from their agreement how accurate each
rule is, and every text gets the posterior probability of being good, so no
single rule decides alone.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironyml.llm.staging import staged

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ended_lines"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any run of ``window`` words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    if len(seen) == len(words):
        return 0
    size = 1
    while size < window:  # name runs of twice the length by the pair of names they consist of
        step = min(size, window - size)
        pairs = codes[:-step] * (codes.max() + 1) + codes[step:]
        codes = np.unique(pairs, return_inverse=True)[1]
        size += step
    repeated = (np.bincount(codes) > 1)[codes]
    change = np.zeros(len(words) + 1, np.int64)
    change[:n] += repeated
    change[window:] -= repeated
    return int((np.cumsum(change) > 0).sum())


def text_statistics(text: str | None) -> list[int]:
    """The counts in ``STATISTICS`` for one whole text; null counts as empty."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space alone
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return [
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        sum(line.rstrip(SPACES)[-1] in ".!?:;\"'”»…" for line in lines),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text statistics of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_statistics(text.as_py()) for text in batch["text"]], np.int64).reshape(-1, len(STATISTICS))
            columns = [batch["doc_id"].cast(pa.int64()), *map(pa.array, counts.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS)
    return docs.select("doc_id", "text").mapInArrow(measure, schema)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 no opinion."""

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    length = F.col("word_chars") / words
    symbols = F.col("n_symbols") / words
    copied = F.col("n_dup_lines") / lines
    repeats = F.col("n_repeat_words") / words
    ended = F.col("n_ended_lines") / lines
    return {
        "long_enough": vote(F.col("n_words") < 20, F.col("n_words") >= 40),
        "word_length": vote((length < 2.5) | (length > 12), length.between(3, 9)),
        "few_symbols": vote(symbols > 0.1, symbols < 0.03),
        "distinct_lines": vote(copied > 0.3, copied < 0.1),
        "little_repetition": vote(repeats > 0.3, repeats < 0.1),
        "finished_lines": vote(ended < 0.1, ended > 0.5),
    }


# For each rule and vote (-1, 0, 1): its probability for a good and for a bad text.
Accuracies = list[dict[int, tuple[float, float]]]


def estimate_accuracies(patterns: Counter[tuple[int, ...]], rounds: int = 100) -> tuple[float, Accuracies]:
    """Share of good texts and how good and bad texts fare with each rule.

    Works on counted vote patterns and takes rules to err independently. A
    rule that votes alike on both kinds carries no weight. Rules are never
    held worse than a guess, so the two kinds can't trade places.
    """
    width = len(next(iter(patterns), ()))
    total = max(1, sum(patterns.values()))
    good: float = 0.8
    rules: Accuracies = [{-1: (0.1, 0.6), 0: (0.2, 0.2), 1: (0.7, 0.2)} for _ in range(width)]
    for _ in range(rounds):
        shares = {votes: posterior(votes, good, rules) for votes in patterns}
        good = min(0.99, max(0.01, sum(n * shares[v] for v, n in patterns.items()) / total))
        for rule in range(width):
            sums = {vote: [1e-3 * total * good / 3, 1e-3 * total * (1 - good) / 3] for vote in (-1, 0, 1)}
            for votes, n in patterns.items():
                sums[votes[rule]][0] += n * shares[votes]
                sums[votes[rule]][1] += n * (1 - shares[votes])
            of_good, of_bad = (sum(pair[kind] for pair in sums.values()) for kind in (0, 1))
            rules[rule] = {vote: (pair[0] / of_good, pair[1] / of_bad) for vote, pair in sums.items()}
    return good, rules


def vote_weight(vote: int, rule: dict[int, tuple[float, float]]) -> float:
    """What a vote adds to the log odds of a good text; never against its own sense."""
    of_good, of_bad = rule[vote]
    weight = math.log(of_good / of_bad)
    return max(0.0, weight) if vote > 0 else min(0.0, weight) if vote < 0 else 0.0


def posterior(votes: tuple[int, ...], good: float, rules: Accuracies) -> float:
    """Probability that a text with these votes is good."""
    odds = math.log(good / (1 - good)) + sum(vote_weight(v, rule) for v, rule in zip(votes, rules))
    return 1 / (1 + math.exp(-odds))


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Statistics, ``base_failed``, ``quality`` and ``kept`` for every document.

    A text of under 20 words, or with over 30 % of its words in repeated
    8-word runs, fails outright. Others are kept if their posterior quality
    reaches ``threshold``. Accuracies come from all documents: votes are
    counted by pattern in Spark, at most 3 to the number of rules. A null
    text counts as empty; an empty table gives an empty result.
    """
    votes = rule_votes()
    stats = staged(with_statistics(docs).withColumns(votes), "text-statistics")
    counted = stats.groupBy(*votes).count().collect()
    patterns = Counter({tuple(row)[:-1]: row["count"] for row in counted})
    good, rules = estimate_accuracies(patterns)
    odds = F.lit(math.log(good / (1 - good)))
    for name, rule in zip(votes, rules):
        bad_vote, good_vote = (F.lit(vote_weight(vote, rule)) for vote in (-1, 1))
        odds = odds + F.when(F.col(name) < 0, bad_vote).when(F.col(name) > 0, good_vote).otherwise(0.0)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = stats.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
