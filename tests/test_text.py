"""Text predicates, cleaning, word splitting and tokenisation."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import NGram, Tokenizer
from pyspark.sql import functions as F

from ironyml.functions.text import append_context, clean, has_text, model_tokens, space_words, word_ngrams
from ironyml.operators import filters
from ironyml.operators.text import texts_as_comments

# Inputs and expected outputs of the filters and splitters.
SPLIT_CASES = [
    (None, False, None, None),
    ("", False, [""], [""]),
    ("   ", False, [], []),
    ("\t", True, ["\t"], []),
    ("A  b ", True, ["A", "", "b"], ["a", "", "b"]),
    (" a", True, ["", "a"], ["", "a"]),
    ("a\tb\nc", True, ["a\tb\nc"], ["a", "b", "c"]),
    ("Yeah, RIGHT!", True, ["Yeah,", "RIGHT!"], ["yeah,", "right!"]),
    ("x y​z", True, ["x y​z"], ["x y​z"]),
]


@pytest.fixture()
def texts(spark):
    rows = [(i, t) for i, (t, *_rest) in enumerate(SPLIT_CASES)]
    return spark.createDataFrame(rows, "id int, text string")


def test_has_text_only_counts_plain_spaces_as_blank(texts):
    got = dict(texts.select("id", has_text("text").alias("v")).collect())
    assert [got[i] for i in range(len(SPLIT_CASES))] == [c[1] for c in SPLIT_CASES]


def test_space_words_keep_case_and_drop_trailing_empties(texts):
    got = dict(texts.select("id", space_words("text").alias("v")).collect())
    assert [got[i] for i in range(len(SPLIT_CASES))] == [c[2] for c in SPLIT_CASES]


def test_model_tokens_match_the_ml_tokenizer(texts):
    got = dict(texts.select("id", model_tokens("text").alias("v")).collect())
    assert [got[i] for i in range(len(SPLIT_CASES))] == [c[3] for c in SPLIT_CASES]
    present = texts.where(F.col("text").isNotNull())
    ml = Tokenizer(inputCol="text", outputCol="t").transform(present).select("id", "t").collect()
    assert {r["id"]: r["t"] for r in ml} == {i: got[i] for i in got if SPLIT_CASES[i][0] is not None}


# Cleaning profiles: input, basic, strict, keep_symbols.
CLEAN_CASES = [
    ("\t Oh  SURE \n", "oh  sure", "oh sure", "oh sure"),
    ("It's 100% (not) C#", "it's 100% (not) c#", "its not c", "its 100 not c#"),
    ("wow!nice", "wow!nice", "wow nice", "wownice"),
    ("123!!!", "123!!!", "", "123"),
    ("Café\nbar", "café\nbar", "cafbar", "cafbar"),
    (None, None, None, None),
    ("\u0001x  ", "x ", "x", "x"),
]


@pytest.mark.parametrize("profile,column", [("basic", 1), ("strict", 2), ("keep_symbols", 3)])
def test_cleaning_profiles(spark, profile, column):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CLEAN_CASES)], "id int, text string")
    got = dict(df.select("id", clean("text", profile).alias("v")).collect())
    assert [got[i] for i in range(len(CLEAN_CASES))] == [c[column] for c in CLEAN_CASES]


def test_cleaning_is_idempotent_and_strict_output_is_plain(spark):
    rows = [(c[0],) for c in CLEAN_CASES] + [("  MIXED case\t\ttext ;; with [brackets] ",)]
    df = spark.createDataFrame(rows, "text string")
    once = df.select(clean("text", "basic").alias("t"))
    twice = once.select(clean("t", "basic").alias("t"))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    strict = [r[0] for r in df.select(clean("text", "strict")).collect() if r[0] is not None]
    import re

    assert all(re.fullmatch(r"([a-z_]+( [a-z_]+)*)?", s) for s in strict)


def test_append_context_skips_nulls(spark):
    df = spark.createDataFrame(
        [("a", "ctx"), ("a", None), (None, "ctx"), ("", "ctx")], "text string, ctx string"
    )
    got = [r[0] for r in df.select(append_context("text", "ctx")).collect()]
    assert got == ["actx", "a", None, "ctx"]
    spaced = [r[0] for r in df.select(append_context("text", "ctx", " ")).collect()]
    assert spaced == ["a ctx", "a", None, " ctx"]


def test_word_ngrams_match_the_ml_ngram_stage(spark):
    rows = [(["a", "", "b", "c"],), (["a"],), ([],), (["x", "y"],)]
    df = spark.createDataFrame(rows, "t array<string>")
    for n in (2, 3):
        ours = [r[0] for r in df.select(word_ngrams("t", n)).collect()]
        ml = [r[0] for r in NGram(n=n, inputCol="t", outputCol="g").transform(df).select("g").collect()]
        assert ours == ml


def test_filters_keep_rows_unchanged(spark):
    rows = [(1, 1, "x"), (2, 0, None), (3, None, "y"), (4, 2, "   "), (4, 2, "   "), (5, 1, "\t")]
    df = spark.createDataFrame(rows, "comment_id long, label int, comment string")
    assert sorted(r[0] for r in filters.drop_null_text(df).collect()) == [1, 3, 4, 4, 5]
    assert sorted(r[0] for r in filters.drop_blank_text(df).collect()) == [1, 3, 5]
    assert sorted(r[0] for r in filters.filter_by_label(df, 1).collect()) == [1, 5]
    assert sorted(r[0] for r in filters.valid_comments(df).collect()) == [1, 5]
    valid, rejected = filters.split_quarantine(df)
    assert sorted(r[0] for r in valid.collect()) == [1, 5]
    assert sorted((r[0], r[1]) for r in rejected.collect()) == [
        (2, "null_text"), (3, "bad_label"), (4, "blank_text")
    ]


def test_texts_as_comments_uses_placeholders(spark):
    df = spark.createDataFrame([(7, "hi", "sub", "me"), (8, None, None, None)],
                               "text_id long, text string, subreddit string, author string")
    out = texts_as_comments(df).collect()
    assert [tuple(r) for r in out] == [
        (7, 0, "hi", "", "", None, None, None, "", "", ""),
        (8, 0, None, "", "", None, None, None, "", "", ""),
    ]
