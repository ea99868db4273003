"""Every job with a SQL statement returns exactly what DuckDB computes from
the statement over the same tables (sf0.01 and the odd-rows copy)."""

from __future__ import annotations

import duckdb
import pytest

from ironyml.jobs import corpus, features, models, phrases
from tests.conftest import assert_rows_match, data_dir

TABLES = ("comments", "comment_lines", "incoming_texts", "search_space")

CASES = {
    "drop_null_text": (corpus.drop_null_text, corpus.DROP_NULL_TEXT_SQL),
    "drop_blank_text": (corpus.drop_blank_text, corpus.DROP_BLANK_TEXT_SQL),
    "filter_by_label": (corpus.filter_by_label, corpus.FILTER_BY_LABEL_SQL),
    "clean_basic": (corpus.clean_basic, corpus.CLEAN_BASIC_SQL),
    "clean_strict": (corpus.clean_strict, corpus.CLEAN_STRICT_SQL),
    "clean_keep_symbols": (corpus.clean_keep_symbols, corpus.CLEAN_KEEP_SYMBOLS_SQL),
    "append_subreddit": (corpus.append_subreddit, corpus.APPEND_SUBREDDIT_SQL),
    "append_parent": (corpus.append_parent, corpus.APPEND_PARENT_SQL),
    "append_author": (corpus.append_author, corpus.APPEND_AUTHOR_SQL),
    "texts_as_comments": (corpus.texts_as_comments, corpus.TEXTS_AS_COMMENTS_SQL),
    "explode_words": (corpus.explode_words, corpus.EXPLODE_WORDS_SQL),
    "word_frequencies": (corpus.word_frequencies, corpus.WORD_FREQUENCIES_SQL),
    "frequent_vocabulary": (corpus.frequent_vocabulary, corpus.FREQUENT_VOCABULARY_SQL),
    "class_balance": (corpus.class_balance, corpus.CLASS_BALANCE_SQL),
    "class_balance_by_subreddit": (corpus.class_balance_by_subreddit, corpus.CLASS_BALANCE_BY_SUBREDDIT_SQL),
    "class_examples": (corpus.class_examples, corpus.CLASS_EXAMPLES_SQL),
    "corpus_statistics_report": (corpus.corpus_statistics_report, corpus.CORPUS_STATISTICS_REPORT_SQL),
    "quarantine_bad_rows": (corpus.quarantine_bad_rows, corpus.QUARANTINE_BAD_ROWS_SQL),
    "frequent_ngrams": (corpus.frequent_ngrams, corpus.FREQUENT_NGRAMS_SQL),
    "word2vec_vocabulary": (corpus.word2vec_vocabulary, corpus.WORD2VEC_VOCABULARY_SQL),
    "vocabulary_drift": (corpus.vocabulary_drift, corpus.VOCABULARY_DRIFT_SQL),
    "train_test_split": (features.train_test_split, features.TRAIN_TEST_SPLIT_SQL),
    "index_labels": (features.index_labels, features.INDEX_LABELS_SQL),
    "tokenize": (features.tokenize, features.TOKENIZE_SQL),
    "word_ngrams": (features.word_ngrams, features.WORD_NGRAMS_SQL),
    "hashed_term_counts": (features.hashed_term_counts, features.HASHED_TERM_COUNTS_SQL),
    "idf_weights": (features.idf_weights, features.IDF_WEIGHTS_SQL),
    "tfidf_vectors": (features.tfidf_vectors, features.TFIDF_VECTORS_SQL),
    "prediction_columns": (features.prediction_columns, features.PREDICTION_COLUMNS_SQL),
    "roc_auc": (features.roc_auc, features.ROC_AUC_SQL),
    "verdict_labels": (features.verdict_labels, features.VERDICT_LABELS_SQL),
    "naive_bayes_top_words": (features.naive_bayes_top_words, features.NAIVE_BAYES_TOP_WORDS_SQL),
    "naive_bayes": (models.naive_bayes, models.NAIVE_BAYES_SQL),
    "vector_elements": (features.vector_elements, features.VECTOR_ELEMENTS_SQL),
    "set_phrases": (phrases.set_phrases, phrases.SET_PHRASES_SQL),
    "duplicate_text_leakage": (models.duplicate_text_leakage, models.DUPLICATE_TEXT_LEAKAGE_SQL),
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    got = job(spark, root)
    expected = duck(root).execute(sql)
    columns = [d[0] for d in expected.description]
    want = expected.fetchall()
    assert got.columns == columns
    assert_rows_match(got.collect(), want)
