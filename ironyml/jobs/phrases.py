"""Set phrases: word pairs that follow each other far more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironyml.functions.text import model_tokens
from ironyml.jobs.corpus import NON_BLANK_COMMENTS_SQL, tokens_sql
from ironyml.operators.filters import drop_blank_text
from ironyml.sources import store, tables

LEAST_PAIRS = 10
LEAST_SCORE = 10.83  # chance alone exceeds it once in a thousand pairs


def count_pairs(texts: DataFrame, text_col: str = "comment") -> DataFrame:
    """``first, second, n_pair``: how often each two tokens are neighbours."""
    token = model_tokens(text_col)
    pairs = F.arrays_zip(token.alias("first"), F.slice(token, 2, F.greatest(F.size(token), F.lit(1))).alias("second"))
    found = texts.select(F.explode(pairs).alias("pair")).select("pair.first", "pair.second")
    return found.where("first <> '' AND second <> ''").groupBy("first", "second").agg(F.count("*").alias("n_pair"))


def score_phrases(pairs: DataFrame, least_pairs: int = LEAST_PAIRS, least_score: float = LEAST_SCORE) -> DataFrame:
    """``phrase, n_pair, n_first, n_second, score`` of pairs seen more often than chance explains.

    The score compares the pair's counts with those of its words by log
    likelihood. ``pairs`` is read several times, so pass a written table.
    """
    total = pairs.agg(F.sum("n_pair")).first()[0] or 0
    found = pairs.where(F.col("n_pair") > least_pairs)
    for side in ("first", "second"):
        found = found.join(pairs.groupBy(side).agg(F.sum("n_pair").alias(f"n_{side}")), side)
    pair, first, second = F.col("n_pair"), F.col("n_first"), F.col("n_second")
    score = F.lit(0.0)
    for seen, row, column in (
        (pair, first, second),
        (first - pair, first, total - second),
        (second - pair, total - first, second),
        (total - first - second + pair, total - first, total - second),
    ):
        expected = row.cast("double") * column / F.lit(float(total or 1))
        score = score + F.when(seen > 0, 2 * seen * F.ln(seen / expected)).otherwise(0.0)
    found = found.select(F.concat_ws(" ", "first", "second").alias("phrase"), "n_pair", "n_first", "n_second", score.alias("score"))
    return found.where((pair > first.cast("double") * second / F.lit(float(total or 1))) & (F.col("score") > least_score))


def set_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The set phrases of all comments with text."""
    pairs = count_pairs(drop_blank_text(tables.comments(spark, root).select("comment")))
    location = store.workspace(spark, "tables", store.slug(root), "word_pairs")
    return score_phrases(spark.read.parquet(store.publish_table(pairs, location)))


SET_PHRASES_SQL = f"""
WITH texts AS (SELECT {tokens_sql()} AS t FROM ({NON_BLANK_COMMENTS_SQL})),
pairs AS (
  SELECT t[i] AS a, t[i + 1] AS b, count(*) AS n FROM (SELECT t, unnest(range(1, len(t))) AS i FROM texts)
  WHERE t[i] <> '' AND t[i + 1] <> '' GROUP BY ALL
),
counted AS (
  SELECT a, b, n, sum(n) OVER (PARTITION BY a) AS na, sum(n) OVER (PARTITION BY b) AS nb, sum(n) OVER ()::DOUBLE AS total FROM pairs
),
cells AS (
  SELECT *, unnest([
    {{'o': n, 'e': na * nb / total}},
    {{'o': na - n, 'e': na * (total - nb) / total}},
    {{'o': nb - n, 'e': (total - na) * nb / total}},
    {{'o': total - na - nb + n, 'e': (total - na) * (total - nb) / total}}
  ]) AS cell FROM counted WHERE n > {LEAST_PAIRS} AND n > na * nb / total
)
SELECT a || ' ' || b AS phrase, n AS n_pair, na::BIGINT AS n_first, nb::BIGINT AS n_second,
  sum(CASE WHEN cell.o > 0 THEN 2 * cell.o * ln(cell.o / cell.e) ELSE 0 END) AS score
FROM cells GROUP BY ALL HAVING score > {LEAST_SCORE}
"""
