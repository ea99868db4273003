"""Missing, repeated and very large ids, and rows that repeat, keep their own results."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ironyml.llm import jobs, language, packing, passages, pseudonyms, quality, repeats, shards, substrings

from .conftest import prose

BIG = 2**60 + 1  # doubles can't tell it from its neighbours
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd(spark):
    texts = [prose(i, 60) for i in range(5)]
    rows = [(None, texts[0]), (BIG, texts[1]), (BIG + 2, texts[2]), (7, texts[3]), (7, texts[3]), (7, texts[4]), (8, texts[3])]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


@pytest.mark.parametrize(
    "work",
    [quality.judge_quality, lambda docs: packing.pack_documents(docs, TOKENIZER), passages.remove_repeated_passages, substrings.remove_repeated_substrings],
)
def test_every_row_gets_its_own_id_back(odd, work):
    found = [row["doc_id"] for row in work(odd).collect()]
    assert sorted(found, key=str) == sorted([None, BIG, BIG + 2, 7, 7, 7, 8], key=str)


def test_of_equal_rows_one_keeps_its_text(odd):
    found = substrings.remove_repeated_substrings(odd).collect()
    sizes = {row["doc_id"]: [] for row in found}
    for row in found:
        sizes[row["doc_id"]].append(row["n_bytes"] - row["n_removed"])
    assert sizes[8] == [0] and sorted(sizes[7])[0] == 0 and sorted(sizes[7])[1] > 0
    assert all(min(sizes[doc_id]) > 0 for doc_id in (None, BIG, BIG + 2))


def test_long_texts_have_the_same_anchors_in_parts():
    codes = np.random.default_rng(1).integers(0, 5, 3000).astype(np.uint64)

    def windows(*options) -> set:
        keys, starts, n = repeats.owned_windows(codes, 20, 8, *options)
        return {(key, start + i) for key, start, size in zip(keys, starts, n) for i in range(size)}

    assert {start for _, start in windows(700)} == {start for _, start in windows()} == set(range(2981))
    assert len(windows(700) - windows()) == 0


def test_letters_of_all_scripts_and_no_other_numbers():
    assert language.words_of("हिन्दी ½ ② x²y_é́") == ["▁हिन्दी", "▁x", "▁y", "▁é́"]
    assert not language.words_of("½ ② ² 12 _ ́")


def test_slashed_dates_get_as_many_pseudonyms_as_there_are(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1900-01-01', DATE'2099-12-31')) AS day")
    forms = [days.select(F.date_format("day", form).alias("text")) for form in ("dd/MM/yyyy", "MM/dd/yyyy")]
    dates = forms[0].unionByName(forms[1]).distinct().repartition(8)
    found = pseudonyms.pseudonymise(dates, "a key made up for this test")
    counts = found.agg(F.count("*"), F.count_distinct("text"), F.sum("n_pseudonyms")).first()
    assert counts[0] == counts[1] == 117_298 and counts[2] > 117_000


def test_a_saved_slot_map_is_edited_not_replaced(spark, scratch_dir):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (100 + F.col("id") % 900).alias("size"))
    first = shards.shard_rows(rows, "doc_id", "size", 8, f"{scratch_dir}/map")
    before = {row["doc_id"]: row["shard"] for row in first.collect()}
    more = rows.unionByName(rows.where("doc_id < 300").withColumn("doc_id", F.col("doc_id") + 50_000))
    after = {row["doc_id"]: row["shard"] for row in shards.shard_rows(more, "doc_id", "size", 8, f"{scratch_dir}/map").collect()}
    assert shards.latest_map(spark, f"{scratch_dir}/map")[0] == 2
    assert sum(after[doc_id] != shard for doc_id, shard in before.items()) < 0.02 * len(before)


def test_pipeline_runs_over_odd_rows(spark, odd, scratch_dir):
    docs = odd.withColumns({"lang": F.lit("aa"), "source": F.lit("x")})
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    leak = " ".join(prose(1, 60).split()[:12])  # a passage of one document
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {row["doc_id"] for row in found} == {None, BIG + 2, 7}
    assert jobs.benchmark_leaks(spark, scratch_dir).where("contaminated").first()["doc_id"] == BIG
