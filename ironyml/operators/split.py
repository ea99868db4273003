"""Seeded, partitioning-independent train/test splits.

A row's side is a pure function of its key and the seed: the first eight hex
digits of ``md5("<seed>:<key>")`` read as a fraction of 2^32, compared with
the cumulative weights. Unlike ``randomSplit`` the result does not change
with the number of partitions, the file layout or the row order, needs no
sort or cache, and copies of a record (same key) always land on one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 1234
DEFAULT_WEIGHTS = (0.8, 0.2)
SIDES = ("train", "test")


def unit_hash(key: Column | str, seed: int) -> Column:
    """A uniform value in [0, 1) derived from ``seed`` and ``key``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def side_of(
    key: Column | str,
    seed: int = DEFAULT_SEED,
    weights: tuple[float, ...] = DEFAULT_WEIGHTS,
    names: tuple[str, ...] = SIDES,
) -> Column:
    """The side name for each key, by cumulative (normalised) weights."""
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = unit_hash(key, seed)
    expr, bound = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        bound += w / total
        expr = F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def with_side(df: DataFrame, key: str = "comment_id", seed: int = DEFAULT_SEED,
              weights: tuple[float, ...] = DEFAULT_WEIGHTS, col: str = "side") -> DataFrame:
    return df.withColumn(col, side_of(key, seed, weights))


def hash_split(
    df: DataFrame, key: str = "comment_id", seed: int = DEFAULT_SEED, train_share: float = DEFAULT_WEIGHTS[0]
) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows of ``df``; disjoint and together complete."""
    u = unit_hash(key, seed)
    return df.where(u < F.lit(train_share)), df.where(u >= F.lit(train_share))
