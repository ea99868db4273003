"""Hashed counts, IDF, TF-IDF, label indexing, word statistics and TSV parsing."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.feature import IDF, HashingTF, Tokenizer
from pyspark.sql import functions as F

from ironyml.operators import features, stats
from ironyml.sources.tsv import parse_comment_lines

# A six-row corpus, invented for the test.
SIX = [
    (1, 1, "Oh great another Monday"),
    (2, 1, "oh great great"),
    (3, 1, "Yeah right"),
    (4, 0, "great game"),
    (5, 0, "see you Monday"),
    (6, 0, "right"),
]


def six(spark):
    return spark.createDataFrame(SIX, "comment_id long, label int, comment string")


def test_hashed_counts_sum_to_token_counts(spark):
    df = six(spark).union(spark.createDataFrame([(7, 0, ""), (8, 0, " a  b ")], "comment_id long, label int, comment string"))
    counts = features.hashed_term_counts(df, num_features=1 << 10)
    totals = {r[0]: r[1] for r in counts.groupBy("comment_id").agg(F.sum("count")).collect()}
    tokens = {r[0]: len(r[1]) for r in Tokenizer(inputCol="comment", outputCol="t").transform(df).select("comment_id", "t").collect()}
    assert totals == {k: float(v) for k, v in tokens.items()}


def test_idf_matches_the_ml_idf_and_the_formula(spark):
    df = six(spark)
    ours = {r["bucket"]: (r["df"], r["idf"]) for r in features.idf_weights(df).collect()}
    tf = HashingTF(inputCol="t", outputCol="tf", numFeatures=features.DEFAULT_NUM_FEATURES).transform(
        Tokenizer(inputCol="comment", outputCol="t").transform(df)
    )
    model = IDF(inputCol="tf", outputCol="x").fit(tf)
    ml_idf = model.idf.toArray()
    for bucket, (dfreq, idf) in ours.items():
        assert abs(ml_idf[bucket] - idf) < 1e-12
        assert abs(idf - math.log(7 / (dfreq + 1))) < 1e-12
    # 'great' is in three rows, 'oh' in two, 'game' in one.
    assert sorted(round(v[1], 6) for v in ours.values())[:3] == [0.559616, 0.847298, 0.847298]


def test_tfidf_weights_are_count_times_idf(spark):
    df = six(spark)
    idf = {r["bucket"]: r["idf"] for r in features.idf_weights(df).collect()}
    counts = {(r[0], r[1]): r[2] for r in features.hashed_term_counts(df).collect()}
    weights = {(r[0], r[1]): r[2] for r in features.tfidf_vectors(df).collect()}
    assert set(weights) == set(counts)
    for key, w in weights.items():
        assert abs(w - counts[key] * idf[key[1]]) < 1e-12


def test_index_labels_orders_by_frequency_then_text(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (10,), (2,), (2,)], "label int")
    got = {r["label"]: (r["n"], r["label_index"]) for r in features.index_labels(df).collect()}
    assert got == {1: (2, 0.0), 2: (2, 1.0), 0: (1, 2.0), 10: (1, 3.0)}


def test_word_statistics(spark):
    df = six(spark)
    freq = dict(stats.word_frequencies(df).collect())
    assert freq["great"] == 4 and freq["Monday"] == 2 and freq["Oh"] == 1 and freq["oh"] == 1
    assert sum(freq.values()) == sum(len(t.split(" ")) for _, _, t in SIX)
    # One word seen 10 times and one 11 times: only the second is frequent.
    rows = [("ten",)] * 10 + [("eleven",)] * 11
    vocab = stats.frequent_vocabulary(spark.createDataFrame(rows, "comment string"))
    assert [r[0] for r in vocab.collect()] == ["eleven"]
    assert stats.approx_vocabulary_size(df) == len(freq)


def test_class_examples_are_distinct_and_bounded(spark):
    rows = [(i, i % 2, f"text {i}") for i in range(400)] + [(3, 1, "text 3")] * 5
    df = spark.createDataFrame(rows, "comment_id long, label int, comment string")
    ex = stats.class_examples(df, k=75).collect()
    assert len(ex) == 150 and len({r[0] for r in ex}) == 150
    report = {r["label"]: r for r in stats.corpus_statistics(df, k=75).collect()}
    assert report[1]["n_comments"] == 205 and report[0]["n_total"] == 405
    assert len(report[0]["examples"]) == 75


def test_ngram_and_token_vocabularies(spark):
    rows = [("Oh great great",)] * 11 + [("oh GREAT",)]
    df = spark.createDataFrame(rows, "comment string")
    grams = dict(stats.ngram_frequencies(df, 2, 10).collect())
    assert grams == {"oh great": 12, "great great": 11}
    vocab = dict(stats.token_vocabulary(df, 5).collect())
    assert vocab == {"oh": 12, "great": 23}


# Raw export lines with malformed fields, invented for the test.
LINES = [
    ("f1", 1, "label\tcomment\tauthor\tsubreddit\tscore\tups\tdowns\tdate\tcreated_utc\tparent_comment"),
    ("f1", 2, "1\tok\tau\tsub\tx\t2\t3\t2010-01\t2010-01-01 00:00:00\tparent"),
    ("f1", 3, "x\ttext\tau"),
    ("f1", 4, "0\tonly two"),
    ("f1", 5, "1\t\tau\tsub\t1\t1\t0\td\tc\tp"),
    ("f1", 6, "1\t   \tau"),
    ("f1", 7, '1\t"quoted\ttab"\tau\tsub\t5'),
    ("f1", 8, '1\t"never closed\tau\tsub\t5'),
    ("f1", 9, ""),
    ("f1", 10, "0\tcr\tau\r"),
    ("f1", 11, "1\ta\tb\tc\t1\t2\t3\td\te\tf\textra"),
]


def test_export_lines_parse_permissively(spark):
    df = spark.createDataFrame(LINES, "source_file string, line_no int, line string")
    got = {r["line_no"]: r for r in parse_comment_lines(df).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8, 10, 11]
    assert got[1]["label"] is None and got[1]["comment"] == "comment"
    assert got[2]["score"] is None and got[2]["ups"] == 2 and got[2]["parent_comment"] == "parent"
    assert got[3]["label"] is None and got[3]["comment"] == "text" and got[3]["subreddit"] is None
    assert got[4]["comment"] == "only two" and got[4]["author"] is None
    assert got[5]["comment"] is None and got[5]["author"] == "au"
    assert got[6]["comment"] == "   "
    assert got[7]["comment"] == "quoted\ttab" and got[7]["score"] == 5
    assert got[8]["comment"].startswith("never closed\tau") and got[8]["author"] is None
    assert got[10]["author"] == "au"
    assert got[11]["parent_comment"] == "f"
    counts = Counter(r["source_file"] for r in got.values())
    assert counts == {"f1": 10}


def test_reading_files_matches_parsing_lines(spark, scratch_dir):
    from ironyml.sources.tsv import read_comment_files

    lines = [line for _, _, line in LINES]
    path = f"{scratch_dir}/export.tsv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    from_files = read_comment_files(spark, path).drop("source_file")
    table = spark.createDataFrame(LINES, "source_file string, line_no int, line string")
    from_lines = parse_comment_lines(table).drop("source_file", "line_no")
    assert sorted(map(tuple, from_files.collect()), key=repr) == sorted(map(tuple, from_lines.collect()), key=repr)


def test_command_line_lists_every_job():
    from ironyml.__main__ import find_job, job_names

    names = job_names()
    assert "train_select_evaluate" in names and "score_new_text" in names
    assert "saved_winner" not in names and "tokens_sql" not in names
    assert find_job("class_balance").__name__ == "class_balance"


def test_tree_fitted_naive_bayes_equals_the_stock_fit(spark):
    import numpy as np
    from pyspark.ml.classification import NaiveBayes

    from ironyml.plans import estimators

    df = six(spark).withColumn("target", F.col("label").cast("double"))
    x = features.tfidf_pipeline(num_features=1 << 8).fit(df).transform(df).repartition(80)
    stock = NaiveBayes(featuresCol="features", labelCol="target").fit(x)
    assert x.rdd.getNumPartitions() > estimators.SPREAD
    tree = estimators.SpreadNaiveBayes(featuresCol="features", labelCol="target").fit(x)
    assert np.allclose(stock.theta.toArray(), tree.theta.toArray(), rtol=1e-12, atol=1e-12)
    assert np.allclose(stock.pi.toArray(), tree.pi.toArray(), rtol=1e-12, atol=1e-12)


def test_export_lines_are_numbered_across_file_splits(spark, scratch_dir):
    from ironyml.sources.tsv import read_export_lines, scan_export_files

    # Many copies of the malformed lines, so the file spans several splits.
    body = [line for _ in range(40) for _, _, line in LINES]
    with open(f"{scratch_dir}/a.tsv", "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(body) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 3
        got = sorted((r.line_no, r.line) for r in read_export_lines(spark, scratch_dir).collect())
        assert got == [(i + 1, line.rstrip("\r")) for i, line in enumerate(body)]
        table = spark.createDataFrame(
            [("a.tsv", i + 1, line) for i, line in enumerate(body)], "source_file string, line_no int, line string"
        )
        assert sorted(map(tuple, scan_export_files(spark, scratch_dir).collect()), key=repr) == sorted(
            map(tuple, parse_comment_lines(table).collect()), key=repr
        )
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_command_line_writes_a_new_folder(spark, scratch_dir):
    from ironyml.__main__ import main

    from tests.conftest import data_dir

    out = f"{scratch_dir}/balance"
    assert main(["class_balance", data_dir("sf0.001"), "--output", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.n_total == row.n_positive + row.n_negative > 0
