"""Row filters and record validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ironyml.functions.text import has_text

CLASS_LABELS = (0, 1)


def drop_null_text(df: DataFrame, text_col: str = "comment") -> DataFrame:
    """Rows whose text is present; empty and whitespace-only texts stay."""
    return df.where(F.col(text_col).isNotNull())


def drop_blank_text(df: DataFrame, text_col: str = "comment") -> DataFrame:
    """Rows whose text is present and not made only of U+0020 spaces.

    A lone tab, newlines or non-breaking spaces count as text.
    """
    return df.where(has_text(text_col))


def filter_by_label(df: DataFrame, k: int = 1, label_col: str = "label") -> DataFrame:
    """Rows of one class; null labels never match."""
    return df.where(F.col(label_col) == F.lit(k))


def is_trainable(label_col: str = "label", text_col: str = "comment") -> Column:
    """A record a classifier can learn from: label 0 or 1 and non-blank text.

    A filter predicate: null (a null label) counts as not trainable. Kept
    free of null-coalescing so the label and null checks reach the scan.
    """
    return F.col(label_col).isin(*CLASS_LABELS) & has_text(text_col)


def valid_comments(df: DataFrame, label_col: str = "label", text_col: str = "comment") -> DataFrame:
    """Trainable records; repeated rows are kept and count each time."""
    return df.where(is_trainable(label_col, text_col))


def rejection_reason(label_col: str = "label", text_col: str = "comment") -> Column:
    """Why a record cannot be trained on, or null when it can.

    Checked in order: missing text, blank text, then a label that is null or
    not 0 or 1. The first failing check names the reason.
    """
    text, label = F.col(text_col), F.col(label_col)
    return (
        F.when(text.isNull(), F.lit("null_text"))
        .when(~has_text(text), F.lit("blank_text"))
        .when(~F.coalesce(label.isin(*CLASS_LABELS), F.lit(False)), F.lit("bad_label"))
    )


def split_quarantine(
    df: DataFrame, key: str = "comment_id", label_col: str = "label", text_col: str = "comment"
) -> tuple[DataFrame, DataFrame]:
    """Split records into (trainable rows, rejected records with a reason).

    Trainable rows keep every column and repeat as in the input. Rejected
    records appear once per key with ``key, reason, label, comment``.
    """
    reason = rejection_reason(label_col, text_col)
    valid = df.where(reason.isNull())
    rejected = (
        df.select(key, reason.alias("reason"), label_col, text_col)
        .where(F.col("reason").isNotNull())
        .distinct()
    )
    return valid, rejected
