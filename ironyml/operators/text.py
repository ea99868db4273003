"""Text-shaping operators over comment tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironyml.functions.text import append_context as _append
from ironyml.functions.text import clean, space_words


def clean_text(df: DataFrame, profile: str = "basic", text_col: str = "comment") -> DataFrame:
    """Replace the text column by its cleaned form; other columns untouched."""
    return df.withColumn(text_col, clean(text_col, profile))


def append_context(
    df: DataFrame, context_col: str, sep: str = "", text_col: str = "comment"
) -> DataFrame:
    """Append a context column (subreddit, parent comment, author) to the text.

    With the default empty separator the context is glued to the last word,
    as the original model input was built. A null context adds nothing.
    """
    return df.withColumn(text_col, _append(text_col, context_col, sep))


def explode_words(df: DataFrame, key: str = "comment_id", text_col: str = "comment") -> DataFrame:
    """One row per word occurrence: ``key, pos, word`` (split at single spaces)."""
    return df.select(key, F.posexplode(space_words(text_col)).alias("pos", "word"))


def texts_as_comments(
    df: DataFrame, key: str = "text_id", text_col: str = "text", label: int = 0
) -> DataFrame:
    """Lift bare texts into the ten-field comment record a comment model scores.

    The label is a placeholder, the other strings are empty and the vote
    counts null, so no field of the source row leaks into the model input.
    """
    empty = F.lit("")
    nothing = F.lit(None).cast("int")
    return df.select(
        F.col(key),
        F.lit(label).cast("int").alias("label"),
        F.col(text_col).alias("comment"),
        empty.alias("author"),
        empty.alias("subreddit"),
        nothing.alias("score"),
        nothing.alias("ups"),
        nothing.alias("downs"),
        empty.alias("date"),
        empty.alias("created_utc"),
        empty.alias("parent_comment"),
    )
