"""Feature jobs: splits, tokens, n-grams, hashed counts, TF-IDF, embeddings,
and the closed-form naive Bayes model used for exact, reproducible scores.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import ironyml
from ironyml.functions.vectors import sparse_entries, vector_element
from ironyml.operators import features, filters, split
from ironyml.operators.evaluation import roc_auc as exact_auc
from ironyml.operators.evaluation import roc_auc_binned as binned_auc
from ironyml.plans import scoring
from ironyml.jobs.corpus import VALID_COMMENTS_SQL, ngrams_sql, tokens_sql
from ironyml.sources import store, tables

KEY = "comment_id"


def _valid(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return filters.valid_comments(tables.comments(spark, root)).select(*cols)


def _present(spark: SparkSession, root: str) -> DataFrame:
    """Distinct comments with non-null text (copies of a record are identical)."""
    return filters.drop_null_text(tables.comments(spark, root).select(KEY, "comment")).distinct()


def train_test_split(spark: SparkSession, root: str, seed: int = split.DEFAULT_SEED) -> DataFrame:
    """``comment_id, side``: the train or test side of each valid comment."""
    rows = _valid(spark, root, KEY).distinct()
    return split.with_side(rows, KEY, seed)


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    """``label, n, label_index``: valid labels indexed by descending frequency."""
    return features.index_labels(_valid(spark, root, "label"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """``comment_id, tokens``: model tokens of every comment with text."""
    return features.tokenize(_present(spark, root)).select(KEY, "tokens")


def word_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """``comment_id, n, ngrams``: word bigrams and trigrams of the model tokens."""
    tokens = features.tokenize(_present(spark, root))
    parts = [features.ngrams(tokens, n).select(KEY, F.lit(n).alias("n"), "ngrams") for n in (2, 3)]
    return parts[0].unionByName(parts[1])


def hashed_term_counts(spark: SparkSession, root: str,
                       num_features: int = features.DEFAULT_NUM_FEATURES) -> DataFrame:
    """``comment_id, bucket, count``: hashed term counts of every comment with text."""
    return features.hashed_term_counts(_present(spark, root), KEY, "comment", num_features)


def idf_weights(spark: SparkSession, root: str, num_features: int = features.DEFAULT_NUM_FEATURES) -> DataFrame:
    """``bucket, df, idf`` fitted over all valid comments (repeats count)."""
    return features.idf_weights(_valid(spark, root, "comment"), "comment", num_features)


def tfidf_vectors(spark: SparkSession, root: str, num_features: int = features.DEFAULT_NUM_FEATURES) -> DataFrame:
    """``comment_id, bucket, weight``: TF-IDF of each valid comment, unnormalised."""
    return features.tfidf_vectors(_valid(spark, root, KEY, "comment"), KEY, "comment", num_features)


def word2vec_features(spark: SparkSession, root: str) -> DataFrame:
    """``comment_id, features``: averaged word vectors learnt on valid comments."""
    return features.word2vec_features(_valid(spark, root, KEY, "comment"), KEY, "comment")


def _exact_bayes(spark: SparkSession, root: str):
    """The closed-form naive Bayes model of these comments: loaded when saved for
    this version of the table, else fitted on all valid comments and saved."""
    comments = tables.comments(spark, root)
    location = store.workspace(
        spark, "models", store.slug(root), f"exact_naive_bayes-{store.fingerprint(comments)}-{ironyml.__version__}"
    )
    found = store.load_latest_model(spark, location)
    if found is not None:
        return found[0]
    model = scoring.exact_naive_bayes(comments)
    store.save_model(model, location, spark, note="exact naive bayes")
    return model


def prediction_columns(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes raw scores, probability and prediction per valid comment."""
    model = _exact_bayes(spark, root)
    rows = _valid(spark, root, KEY, "label", "comment").distinct()
    return scoring.class_scores(model, rows, (KEY, "label"))


def vector_elements(spark: SparkSession, root: str) -> DataFrame:
    """Model vectors as plain arrays and single elements, ready to sort and export.

    Per distinct valid comment, under the naive Bayes model: the raw scores
    and probabilities as arrays, their label-1 elements, the margin, and the
    number and largest weight of the comment's non-zero TF-IDF features.
    """
    model = _exact_bayes(spark, root)
    rows = _valid(spark, root, KEY, "label", "comment").distinct()
    out = model.transform(rows)
    entries = sparse_entries("features")
    return out.select(
        KEY,
        "label",
        vector_to_array("rawPrediction").alias("raw_scores"),
        vector_to_array("probability").alias("probabilities"),
        vector_element("rawPrediction", 1).alias("raw_positive"),
        vector_element("probability", 1).alias("prob_positive"),
        (vector_element("rawPrediction", 1) - vector_element("rawPrediction", 0)).alias("margin"),
        F.size(entries).alias("n_features"),
        F.array_max(F.transform(entries, lambda e: e["value"])).alias("max_feature_weight"),
    )


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """``n_positive, n_negative, auc``: exact AUC of naive Bayes margins on all valid rows."""
    model = _exact_bayes(spark, root)
    scored = scoring.class_scores(model, _valid(spark, root, "label", "comment"), ("label",))
    scored = scored.withColumn("margin", F.col("raw_positive") - F.col("raw_negative"))
    return exact_auc(scored, "label", "margin").select("n_positive", "n_negative", "auc")


def roc_auc_binned(spark: SparkSession, root: str, num_bins: int = 1000) -> DataFrame:
    """``auc_approx``: the same AUC from a curve of at most ``num_bins`` points."""
    model = _exact_bayes(spark, root)
    scored = scoring.class_scores(model, _valid(spark, root, "label", "comment"), ("label",))
    scored = scored.withColumn("margin", F.col("raw_positive") - F.col("raw_negative"))
    return spark.createDataFrame([(binned_auc(scored, "label", "margin", num_bins),)], "auc_approx double")


def verdict_labels(spark: SparkSession, root: str) -> DataFrame:
    """``text_id, margin, prediction, verdict`` for incoming texts under naive Bayes."""
    model = _exact_bayes(spark, root)
    texts = scoring.scorable_texts(tables.incoming_texts(spark, root).select("text_id", "text"))
    texts = texts.distinct().withColumnRenamed("text", "comment")
    scored = scoring.class_scores(model, texts, ("text_id",))
    margin = F.col("raw_positive") - F.col("raw_negative")
    return scored.select(
        "text_id",
        margin.alias("margin"),
        F.when(margin > 0, 1.0).otherwise(0.0).alias("prediction"),
    ).withColumn("verdict", scoring.verdict("prediction"))


def naive_bayes_top_words(spark: SparkSession, root: str, k: int = scoring.TOP_WORDS) -> DataFrame:
    """``side, rank, word, margin``: frequent words most tied to each class by naive Bayes."""
    model = _exact_bayes(spark, root)
    return scoring.indicative_words(model, tables.comments(spark, root), k)



# DuckDB SQL stating what each job above returns, over views named after the
# input tables; the test suite compares every job with its statement.

TRAIN_TEST_SPLIT_SQL = (
    "SELECT DISTINCT comment_id, CASE WHEN CAST(CAST('0x' || substr(md5('1234:' || CAST(comment_id AS VARCHAR)), "
    "1, 8) AS UBIGINT) AS DOUBLE) / CAST(4294967296 AS DOUBLE) < 0.8 THEN 'train' ELSE 'test' END AS side "
    f"FROM ({VALID_COMMENTS_SQL})"
)
INDEX_LABELS_SQL = (
    "SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) "
    f"AS label_index FROM (SELECT label, count(*) AS n FROM ({VALID_COMMENTS_SQL}) GROUP BY label)"
)
TOKENIZE_SQL = f"SELECT DISTINCT comment_id, {tokens_sql()} AS tokens FROM comments WHERE comment IS NOT NULL"
WORD_NGRAMS_SQL = " UNION ALL ".join(
    f"SELECT comment_id, {n} AS n, {ngrams_sql('t', n)} AS ngrams FROM "
    f"(SELECT DISTINCT comment_id, {tokens_sql()} AS t FROM comments WHERE comment IS NOT NULL)"
    for n in (2, 3)
)

# HashingTF's bucket of a token in DuckDB: MurmurHash3 (x86, 32-bit, seed 42)
# of the token's UTF-8 bytes, modulo the (power of two) number of buckets.
_M32 = 4294967296
# MurmurHash3 x86 32-bit constants: c1, c2, the block step's addend and the
# two final-mix multipliers.
_C1, _C2, _STEP, _F1, _F2 = 3432918353, 461845907, 3864292196, 2246822507, 3266489909


def _mul(a: str, c: int) -> str:
    return f"CAST((CAST({a} AS HUGEINT) * {c}) % {_M32} AS BIGINT)"


def _rotl(x: str, r: int) -> str:
    return f"((({x} << {r}) | ({x} >> {32 - r})) & {_M32 - 1})"


def _byte(hx: str, i: str) -> str:
    return f"CAST(('0x' || substr({hx}, 2 * ({i}) + 1, 2)) AS BIGINT)"


def _mix(k: str) -> str:
    return _mul(_rotl(_mul(k, _C1), 15), _C2)


def _final(h: str) -> str:
    a = f"xor({h}, {h} >> 16)"
    b = _mul(a, _F1)
    c = f"xor({b}, {b} >> 13)"
    d = _mul(c, _F2)
    return f"xor({d}, {d} >> 16)"


def token_buckets_sql(tokens_relation: str, num_features: int) -> str:
    """``tok, bucket`` for every ``tok`` of ``tokens_relation``."""
    block = "list_transform(range(0, n // 4), lambda j: " + " | ".join(
        f"({_byte('hx', f'4 * j + {b}')} << {8 * b})" for b in range(4)
    ) + ")"
    tail = " + ".join(
        f"(CASE WHEN n % 4 > {b} THEN {_byte('hx', f'4 * (n // 4) + {b}')} << {8 * b} ELSE 0 END)"
        for b in range(3)
    )
    step = f"(({_rotl('xor(h, k)', 13)} * 5 + {_STEP}) % {_M32})"
    body = f"xor(CASE WHEN n % 4 > 0 THEN xor(hb, {_mix('tk')}) ELSE hb END, n)"
    return (
        f"SELECT tok, CAST({_final(body)} % {num_features} AS INTEGER) AS bucket FROM ("
        f"SELECT tok, n, tk, list_reduce(list_transform(ks, lambda k: {_mix('k')}), lambda h, k: {step}, "
        f"CAST(42 AS BIGINT)) AS hb FROM (SELECT tok, n, {block} AS ks, {tail} AS tk FROM ("
        f"SELECT tok, hex(encode(tok)) AS hx, CAST(octet_length(encode(tok)) AS BIGINT) AS n "
        f"FROM ({tokens_relation}))))"
    )


_NF = features.DEFAULT_NUM_FEATURES

HASHED_TERM_COUNTS_SQL = (
    f"WITH docs AS (SELECT DISTINCT comment_id, {tokens_sql()} AS t FROM comments WHERE comment IS NOT NULL), "
    "occ AS (SELECT comment_id, unnest(t) AS tok FROM docs), "
    f"b AS ({token_buckets_sql('SELECT DISTINCT tok FROM occ', _NF)}) "
    "SELECT comment_id, bucket, CAST(count(*) AS DOUBLE) AS count FROM occ JOIN b USING (tok) "
    "GROUP BY comment_id, bucket"
)
IDF_WEIGHTS_SQL = (
    f"WITH docs AS (SELECT row_number() OVER () AS rid, {tokens_sql()} AS t FROM ({VALID_COMMENTS_SQL})), "
    "occ AS (SELECT rid, unnest(t) AS tok FROM docs), "
    f"b AS ({token_buckets_sql('SELECT DISTINCT tok FROM occ', _NF)}), "
    "per AS (SELECT DISTINCT rid, bucket FROM occ JOIN b USING (tok)), "
    "n AS (SELECT count(*) AS n FROM docs) "
    "SELECT bucket, count(*) AS df, ln((n.n + 1.0) / (count(*) + 1.0)) AS idf FROM per, n GROUP BY bucket, n.n"
)
TFIDF_VECTORS_SQL = (
    f"WITH idf AS ({IDF_WEIGHTS_SQL}), "
    f"docs AS (SELECT DISTINCT comment_id, {tokens_sql()} AS t FROM ({VALID_COMMENTS_SQL})), "
    "occ AS (SELECT comment_id, unnest(t) AS tok FROM docs), "
    f"b AS ({token_buckets_sql('SELECT DISTINCT tok FROM occ', _NF)}), "
    "tf AS (SELECT comment_id, bucket, count(*) AS c FROM occ JOIN b USING (tok) GROUP BY comment_id, bucket) "
    "SELECT comment_id, bucket, tf.c * idf.idf AS weight FROM tf JOIN idf USING (bucket)"
)

# Multinomial naive Bayes (smoothing 1, V buckets) fitted on every valid row,
# restated in SQL: per class c, N_c rows, n_cj the summed TF-IDF weight of
# bucket j and n_c the class total; theta_cj = ln((n_cj + 1) / (n_c + V)).
def _nb_model_sql(train_rows: str) -> str:
    """CTEs of the naive Bayes model fitted on ``train_rows`` (label, comment)."""
    idf = (
        f"WITH docs AS (SELECT row_number() OVER () AS rid, {tokens_sql()} AS t FROM ({train_rows})), "
        "occ AS (SELECT rid, unnest(t) AS tok FROM docs), "
        f"b AS ({token_buckets_sql('SELECT DISTINCT tok FROM occ', _NF)}), "
        "per AS (SELECT DISTINCT rid, bucket FROM occ JOIN b USING (tok)), "
        "n AS (SELECT count(*) AS n FROM docs) "
        "SELECT bucket, count(*) AS df, ln((n.n + 1.0) / (count(*) + 1.0)) AS idf FROM per, n GROUP BY bucket, n.n"
    )
    return (
        f"idf AS ({idf}), "
        f"vrows AS (SELECT row_number() OVER () AS rid, label, {tokens_sql()} AS t FROM ({train_rows})), "
        "vocc AS (SELECT rid, label, unnest(t) AS tok FROM vrows), "
        f"vb AS ({token_buckets_sql('SELECT DISTINCT tok FROM vocc', _NF)}), "
        "vx AS (SELECT rid, label, bucket, count(*) * any_value(idf.idf) AS w FROM vocc JOIN vb USING (tok) "
        "JOIN idf USING (bucket) GROUP BY rid, label, bucket), "
        "prior AS (SELECT label, ln((count(*) + 1.0) / ((SELECT count(*) FROM vrows) + 2.0)) AS lp "
        "FROM vrows GROUP BY label), "
        "ncj AS (SELECT label, bucket, sum(w) AS s FROM vx GROUP BY label, bucket), "
        f"nc AS (SELECT label, sum(w) + {_NF} AS d FROM vx GROUP BY label)"
    )


def nb_scores_sql(docs: str, key: str, train_rows: str = VALID_COMMENTS_SQL) -> str:
    """``key, raw_negative, raw_positive`` of naive Bayes for ``docs(key, t)``.

    A bucket no training row holds still gets weight ``ln(N + 1)`` and the
    smoothing-only theta, and each text's terms are summed in bucket order
    before the prior is added, as the fitted model scores.
    """
    return (
        f"WITH {_nb_model_sql(train_rows)}, docs AS ({docs}), "
        f"docc AS (SELECT {key}, unnest(t) AS tok FROM docs), "
        f"db AS ({token_buckets_sql('SELECT DISTINCT tok FROM docc', _NF)}), "
        f"dx AS (SELECT {key}, bucket, count(*) * coalesce(any_value(idf.idf), "
        "ln((SELECT count(*) FROM vrows) + 1.0)) AS w FROM docc JOIN db USING (tok) "
        f"LEFT JOIN idf USING (bucket) GROUP BY {key}, bucket), "
        "cls AS (SELECT prior.label, prior.lp, nc.d FROM prior JOIN nc USING (label)), "
        f"terms AS (SELECT dx.{key}, cls.label, "
        "list_sum(list(dx.w * ln((coalesce(ncj.s, 0) + 1.0) / cls.d) ORDER BY dx.bucket)) AS v "
        "FROM dx CROSS JOIN cls LEFT JOIN ncj ON ncj.label = cls.label AND ncj.bucket = dx.bucket "
        f"GROUP BY dx.{key}, cls.label), "
        f"raw AS (SELECT docs.{key}, cls.label, coalesce(terms.v, 0) + cls.lp AS r FROM docs CROSS JOIN cls "
        f"LEFT JOIN terms ON terms.{key} = docs.{key} AND terms.label = cls.label) "
        f"SELECT {key}, max(r) FILTER (WHERE label = 0) AS raw_negative, "
        f"max(r) FILTER (WHERE label = 1) AS raw_positive FROM raw GROUP BY {key}"
    )


PREDICTION_COLUMNS_SQL = (
    "SELECT d.comment_id, d.label, s.raw_negative, s.raw_positive, "
    "1.0 / (1.0 + exp(s.raw_negative - s.raw_positive)) AS prob_positive, "
    "CAST(CASE WHEN s.raw_positive > s.raw_negative THEN 1 ELSE 0 END AS DOUBLE) AS prediction "
    f"FROM (SELECT DISTINCT comment_id, label FROM ({VALID_COMMENTS_SQL})) d JOIN ("
    + nb_scores_sql(
        f"SELECT DISTINCT comment_id, {tokens_sql()} AS t FROM ({VALID_COMMENTS_SQL})", "comment_id"
    )
    + ") s USING (comment_id)"
)
ROC_AUC_SQL = (
    "WITH s AS (SELECT v.label, p.raw_positive - p.raw_negative AS m FROM ("
    f"SELECT comment_id, label FROM ({VALID_COMMENTS_SQL})) v JOIN ({PREDICTION_COLUMNS_SQL}) p "
    "USING (comment_id)), "
    "g AS (SELECT m, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n "
    "FROM s GROUP BY m), "
    "c AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) "
    "AS below FROM g) "
    "SELECT CAST(sum(p) AS BIGINT) AS n_positive, CAST(sum(n) AS BIGINT) AS n_negative, "
    "CAST(sum(p * (below + 0.5 * n)) AS DOUBLE) / CAST(sum(p) * sum(n) AS DOUBLE) AS auc FROM c"
)
VERDICT_LABELS_SQL = (
    "SELECT text_id, raw_positive - raw_negative AS margin, "
    "CAST(CASE WHEN raw_positive - raw_negative > 0 THEN 1 ELSE 0 END AS DOUBLE) AS prediction, "
    "CASE WHEN raw_positive - raw_negative > 0 THEN 'Sarcastic' ELSE 'Not Sarcastic' END AS verdict FROM ("
    + nb_scores_sql(
        f"SELECT DISTINCT text_id, {tokens_sql('text')} AS t FROM incoming_texts "
        "WHERE text IS NOT NULL AND replace(text, ' ', '') <> ''",
        "text_id",
    )
    + ")"
)
NAIVE_BAYES_TOP_WORDS_SQL = (
    "WITH vocab AS (SELECT word FROM (SELECT unnest(string_split(rtrim(comment, ' '), ' ')) AS word "
    f"FROM ({VALID_COMMENTS_SQL})) GROUP BY word HAVING count(*) > 10), "
    "scored AS (SELECT word, raw_positive - raw_negative AS margin FROM ("
    + nb_scores_sql(f"SELECT word, {tokens_sql('word')} AS t FROM vocab", "word")
    + ")) "
    "SELECT side, CAST(rank AS INTEGER) AS rank, word, margin FROM ("
    "SELECT 'positive' AS side, row_number() OVER (ORDER BY margin DESC, word) AS rank, word, margin FROM scored "
    "UNION ALL SELECT 'negative', row_number() OVER (ORDER BY margin, word), word, margin FROM scored) "
    "WHERE rank <= 15"
)

# Per distinct valid comment: the naive Bayes raw scores and probabilities as
# arrays and elements, the margin, and the count and largest weight of its
# TF-IDF entries.
VECTOR_ELEMENTS_SQL = (
    f"WITH docs AS (SELECT DISTINCT comment_id, label, {tokens_sql()} AS t FROM ({VALID_COMMENTS_SQL})), "
    "occ AS (SELECT comment_id, unnest(t) AS tok FROM docs), "
    f"b AS ({token_buckets_sql('SELECT DISTINCT tok FROM occ', _NF)}), "
    f"idf AS ({IDF_WEIGHTS_SQL}), "
    "w AS (SELECT comment_id, bucket, count(*) * any_value(idf.idf) AS w FROM occ JOIN b USING (tok) "
    "JOIN idf USING (bucket) GROUP BY comment_id, bucket), "
    "f AS (SELECT comment_id, CAST(count(*) AS INTEGER) AS n_features, max(w) AS max_feature_weight "
    "FROM w GROUP BY comment_id), "
    "s AS ("
    + nb_scores_sql(f"SELECT DISTINCT comment_id, {tokens_sql()} AS t FROM ({VALID_COMMENTS_SQL})", "comment_id")
    + ") "
    "SELECT d.comment_id, d.label, [s.raw_negative, s.raw_positive] AS raw_scores, "
    "[1.0 / (1.0 + exp(s.raw_positive - s.raw_negative)), 1.0 / (1.0 + exp(s.raw_negative - s.raw_positive))] "
    "AS probabilities, s.raw_positive, 1.0 / (1.0 + exp(s.raw_negative - s.raw_positive)) AS prob_positive, "
    "s.raw_positive - s.raw_negative AS margin, coalesce(f.n_features, 0) AS n_features, f.max_feature_weight "
    "FROM (SELECT DISTINCT comment_id, label FROM docs) d JOIN s USING (comment_id) LEFT JOIN f USING (comment_id)"
)
