"""Access to ML vector columns (raw scores, probabilities, features)."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_element(c: Column | str, index: int) -> Column:
    """Element ``index`` of a vector column as a double (null past the end).

    Meant for short vectors such as raw scores and probabilities; a long
    sparse feature vector is densified first, so use ``sparse_entries`` there.
    """
    return F.try_element_at(vector_to_array(_col(c)), F.lit(index + 1))


def margin_of(raw: Column | str) -> Column:
    """Positive minus negative raw score of a two-class raw prediction."""
    arr = vector_to_array(_col(raw))
    return arr[1] - arr[0]


def sparse_entries(c: Column | str) -> Column:
    """The non-stored-zero entries of a vector as ``array<struct<index, value>>``.

    Works on sparse vectors without densifying them. Dense vectors carry no
    indices, so their values are numbered.
    """
    v = F.unwrap_udt(_col(c))
    numbered = F.transform(v["values"], lambda _, i: i)
    return F.arrays_zip(F.coalesce(v["indices"], numbered).alias("index"), v["values"].alias("value"))
