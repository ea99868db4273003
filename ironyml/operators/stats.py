"""Corpus statistics: word counts, vocabularies, class balance and examples.

All counts are hash aggregations with map-side partial aggregation, so a
very common word or a dominant class is summed inside each task before the
shuffle and never funnels its rows into one task.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironyml.functions.text import model_tokens, space_words


def word_frequencies(df: DataFrame, text_col: str = "comment") -> DataFrame:
    """``word, n``: occurrences of each space-separated word, case kept."""
    return (
        df.select(F.explode(space_words(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def frequent_vocabulary(df: DataFrame, threshold: int = 10, text_col: str = "comment") -> DataFrame:
    """``word``: the words seen strictly more than ``threshold`` times."""
    return word_frequencies(df, text_col).where(F.col("n") > threshold).select("word")


def ngram_frequencies(
    df: DataFrame, n: int = 2, threshold: int = 10, text_col: str = "comment"
) -> DataFrame:
    """``ngram, n_occurrences`` over model tokens, kept when above ``threshold``.

    The n-grams are those the n-gram recipe hashes (``Tokenizer`` then ``NGram``).
    """
    tokens = Tokenizer(inputCol=text_col, outputCol="_tokens").transform(df.select(text_col))
    grams = NGram(n=n, inputCol="_tokens", outputCol="_grams").transform(tokens)
    grams = grams.select(F.explode("_grams").alias("ngram"))
    return (
        grams.groupBy("ngram")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
        .where(F.col("n_occurrences") > threshold)
    )


def token_vocabulary(df: DataFrame, min_count: int = 5, text_col: str = "comment") -> DataFrame:
    """``token, n_occurrences``: model tokens seen at least ``min_count`` times.

    These are the words an embedding with this minimum count learns vectors for.
    """
    return (
        df.select(F.explode(model_tokens(text_col)).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n_occurrences"))
        .where(F.col("n_occurrences") >= min_count)
    )


def approx_vocabulary_size(df: DataFrame, text_col: str = "comment", log_entries: int = 16) -> int:
    """Number of distinct space-separated words, estimated with a theta sketch.

    Up to ``2^log_entries`` distinct words the count is exact; beyond, its
    standard error is about ``2^(-log_entries / 2)``, 0.4% at the default.
    """
    words = df.select(F.explode(space_words(text_col)).alias("word"))
    sketch = F.theta_sketch_agg("word", log_entries)
    return words.agg(F.theta_sketch_estimate(sketch).alias("n")).first()["n"]


def class_balance(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``n_total, n_positive, n_negative`` in one pass (negatives = total - positives)."""
    return df.agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(F.col(label_col) == 1).alias("n_positive"),
    ).withColumn("n_negative", F.col("n_total") - F.col("n_positive"))


def class_balance_by(df: DataFrame, group_col: str, label_col: str = "label") -> DataFrame:
    """Class balance per exact group value; null forms one group."""
    return (
        df.groupBy(group_col)
        .agg(F.count(F.lit(1)).alias("n_total"), F.count_if(F.col(label_col) == 1).alias("n_positive"))
        .withColumn("n_negative", F.col("n_total") - F.col("n_positive"))
    )


def class_examples(
    df: DataFrame, k: int = 75, key: str = "comment_id", label_col: str = "label", text_col: str = "comment"
) -> DataFrame:
    """Up to ``k`` distinct records per class: ``key, label, text``.

    Picks the smallest keys of each class. The rank filter is planned as a
    window group limit, so every task keeps only its own ``k`` best per class
    before the shuffle; a class holding most of the rows never reaches one
    task whole.
    """
    w = Window.partitionBy(label_col).orderBy(key)
    return (
        df.select(key, label_col, text_col)
        .withColumn("_rank", F.dense_rank().over(w))
        .where(F.col("_rank") <= k)
        .dropDuplicates([key])
        .select(key, label_col, text_col)
    )


def corpus_statistics(
    df: DataFrame, k: int = 75, key: str = "comment_id", label_col: str = "label", text_col: str = "comment"
) -> DataFrame:
    """Per class: ``label, n_comments, n_total, share, examples`` (examples sorted)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_comments"))
    total = Window.partitionBy()
    counts = counts.withColumn("n_total", F.sum("n_comments").over(total)).withColumn(
        "share", F.col("n_comments") / F.col("n_total")
    )
    examples = (
        class_examples(df, k, key, label_col, text_col)
        .groupBy(label_col)
        .agg(F.array_sort(F.collect_list(text_col)).alias("examples"))
    )
    return counts.join(examples, label_col, "left").select(
        label_col, "n_comments", "n_total", "share", "examples"
    )
