"""Corpus jobs: filtering, cleaning, context, words and class statistics.

Each job takes a Spark session and the folder holding the input tables
(``<root>/comments.parquet`` and friends) and returns a DataFrame.

Rows of a table that share its key are identical copies, so "one row per
key" is a plain ``distinct`` over the selected columns: a hash aggregation,
where deduplicating by key alone would sort to pick a first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironyml.functions.text import has_text, model_tokens
from ironyml.operators import filters, stats
from ironyml.operators import text as text_ops
from ironyml.sources import tables

KEY = "comment_id"


def _comments(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    df = tables.comments(spark, root)
    return df.select(*cols) if cols else df


def _valid(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return filters.valid_comments(tables.comments(spark, root)).select(*(cols or ("*",)))


def _non_blank(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Rows with non-blank text, any label (word statistics count them all)."""
    return filters.drop_blank_text(tables.comments(spark, root)).select(*(cols or ("*",)))


def drop_null_text(spark: SparkSession, root: str) -> DataFrame:
    """Every comment row whose text is present, all columns unchanged."""
    return filters.drop_null_text(_comments(spark, root))


def drop_blank_text(spark: SparkSession, root: str) -> DataFrame:
    """Every comment row whose text holds more than U+0020 spaces."""
    return filters.drop_blank_text(_comments(spark, root))


def filter_by_label(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Every comment row of class ``k`` (default 1, sarcastic)."""
    return filters.filter_by_label(_comments(spark, root), k)


def _cleaned(spark: SparkSession, root: str, profile: str) -> DataFrame:
    rows = _comments(spark, root, KEY, "comment").distinct()
    return text_ops.clean_text(rows, profile)


def clean_basic(spark: SparkSession, root: str) -> DataFrame:
    """``comment_id, comment`` with the text lower-cased and trimmed."""
    return _cleaned(spark, root, "basic")


def clean_strict(spark: SparkSession, root: str) -> DataFrame:
    """``comment_id, comment`` reduced to lower-case ASCII words and underscores."""
    return _cleaned(spark, root, "strict")


def clean_keep_symbols(spark: SparkSession, root: str) -> DataFrame:
    """``comment_id, comment`` reduced to lower-case words, digits, ``#``, ``+``, ``_``."""
    return _cleaned(spark, root, "keep_symbols")


def _with_context(spark: SparkSession, root: str, context: str, sep: str = "") -> DataFrame:
    rows = _comments(spark, root, KEY, "comment", context).distinct()
    return text_ops.append_context(rows, context, sep).select(KEY, "comment")


def append_subreddit(spark: SparkSession, root: str, sep: str = "") -> DataFrame:
    """``comment_id, comment`` with the subreddit name appended to the text."""
    return _with_context(spark, root, "subreddit", sep)


def append_parent(spark: SparkSession, root: str, sep: str = "") -> DataFrame:
    """``comment_id, comment`` with the parent comment appended to the text."""
    return _with_context(spark, root, "parent_comment", sep)


def append_author(spark: SparkSession, root: str, sep: str = "") -> DataFrame:
    """``comment_id, comment`` with the author handle appended to the text."""
    return _with_context(spark, root, "author", sep)


def texts_as_comments(spark: SparkSession, root: str) -> DataFrame:
    """Incoming texts lifted into the ten-field comment record."""
    return text_ops.texts_as_comments(tables.incoming_texts(spark, root).select("text_id", "text"))


def explode_words(spark: SparkSession, root: str) -> DataFrame:
    """``comment_id, pos, word``: one row per word occurrence of non-blank comments."""
    return text_ops.explode_words(_non_blank(spark, root, KEY, "comment"))


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """``word, n`` over every non-blank comment, before any split."""
    return stats.word_frequencies(_non_blank(spark, root, "comment"))


def frequent_vocabulary(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """``word``: words seen more than ``threshold`` times in non-blank comments."""
    return stats.frequent_vocabulary(_non_blank(spark, root, "comment"), threshold)


def frequent_ngrams(spark: SparkSession, root: str, n: int = 2, threshold: int = 10) -> DataFrame:
    """``ngram, n_occurrences``: word n-grams seen more than ``threshold`` times."""
    return stats.ngram_frequencies(_non_blank(spark, root, "comment"), n, threshold)


def word2vec_vocabulary(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """``token, n_occurrences``: model tokens of valid comments seen ``min_count``+ times."""
    return stats.token_vocabulary(_valid(spark, root, "comment"), min_count)


def vocabulary_size_approx(spark: SparkSession, root: str) -> DataFrame:
    """``n_words_approx``: estimated number of distinct words in non-blank comments."""
    n = stats.approx_vocabulary_size(_non_blank(spark, root, "comment"))
    return spark.createDataFrame([(int(n),)], "n_words_approx bigint")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """``n_total, n_positive, n_negative`` over valid comments."""
    return stats.class_balance(_valid(spark, root, "label"))


def class_balance_by_subreddit(spark: SparkSession, root: str) -> DataFrame:
    """Class balance of valid comments per exact subreddit value."""
    return stats.class_balance_by(_valid(spark, root, "label", "subreddit"), "subreddit")


def class_examples(spark: SparkSession, root: str, k: int = 75) -> DataFrame:
    """Up to ``k`` distinct example comments per class."""
    return stats.class_examples(_valid(spark, root, KEY, "label", "comment"), k)


def corpus_statistics_report(spark: SparkSession, root: str, k: int = 75) -> DataFrame:
    """Per class: count, share of all valid comments and up to ``k`` examples."""
    return stats.corpus_statistics(_valid(spark, root, KEY, "label", "comment"), k)


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot be trained on, with the first failing check.

    Writes two tables to the workspace: the trainable rows and the rejected
    records. Returns the rejected records as written.
    """
    from ironyml.sources.store import publish_table, read_published, slug, workspace

    valid, rejected = filters.split_quarantine(tables.comments(spark, root))
    base = workspace(spark, "tables", slug(root))
    publish_table(valid, f"{base}/trainable_comments")
    publish_table(rejected, f"{base}/quarantine")
    return read_published(spark, f"{base}/quarantine")



def vocabulary_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the share of words in incoming texts that no training comment holds.

    A rising share tells that retraining is due. Returns ``month, n_texts,
    n_tokens, n_unknown, unknown_share``, months in UTC; a redelivered text
    counts once. Occurrences are summed per month and token before they meet
    the known tokens, so a frequent word is one row.
    """
    known = _valid(spark, root, F.explode(model_tokens("comment")).alias("token")).distinct()
    posted = F.to_utc_timestamp("posted_at", F.current_timezone())
    texts = tables.incoming_texts(spark, root).where(has_text("text")).select("text_id", "posted_at", "text").distinct()
    texts = texts.select(F.trunc(posted, "month").alias("month"), model_tokens("text").alias("tokens"))
    months = texts.groupBy("month").agg(F.count("*").alias("n_texts"), F.sum(F.size("tokens")).alias("n_tokens"))
    used = texts.select("month", F.explode("tokens").alias("token")).groupBy("month", "token").agg(F.count("*").alias("n"))
    unknown = used.join(known, "token", "left_anti").groupBy("month").agg(F.sum("n").alias("n_unknown"))
    counted = months.join(unknown, "month", "left").withColumn("n_unknown", F.coalesce("n_unknown", F.lit(0)))
    return counted.withColumn("unknown_share", F.try_divide("n_unknown", "n_tokens"))



# DuckDB SQL stating what each job above returns, over views named after the
# input tables; the test suite compares every job with its statement.

VALID_COMMENTS_SQL = (
    "SELECT * FROM comments WHERE label IN (0, 1) AND comment IS NOT NULL AND replace(comment, ' ', '') <> ''"
)
NON_BLANK_COMMENTS_SQL = "SELECT * FROM comments WHERE comment IS NOT NULL AND replace(comment, ' ', '') <> ''"
# Words split at single spaces with trailing empty pieces dropped.
SPACE_WORDS_SQL = "string_split(rtrim(comment, ' '), ' ')"
# Java-style lower-casing: dotted capital I and word-final capital sigma.
JAVA_LOWER_SQL = (
    "lower(regexp_replace(regexp_replace({x}, 'İ', 'i' || chr(775), 'g'), "
    "'(\\pL)Σ($|[^\\pL])', '\\1ς\\2', 'g'))"
)
BASIC_CLEAN_SQL = "regexp_replace(" + JAVA_LOWER_SQL + ", '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

DROP_NULL_TEXT_SQL = "SELECT * FROM comments WHERE comment IS NOT NULL"
DROP_BLANK_TEXT_SQL = NON_BLANK_COMMENTS_SQL
FILTER_BY_LABEL_SQL = "SELECT * FROM comments WHERE label = 1"
CLEAN_BASIC_SQL = (
    "SELECT DISTINCT comment_id, " + BASIC_CLEAN_SQL.format(x="comment") + " AS comment FROM comments"
)
CLEAN_STRICT_SQL = (
    "SELECT DISTINCT comment_id, regexp_replace(trim(regexp_replace(regexp_replace("
    + BASIC_CLEAN_SQL.format(x="comment")
    + ", '[/(){}\\[\\]\\|@,;!]', ' ', 'g'), '[^a-zA-Z _]', '', 'g')), ' {2,}', ' ', 'g') AS comment FROM comments"
)
CLEAN_KEEP_SYMBOLS_SQL = (
    "SELECT DISTINCT comment_id, regexp_replace(trim(regexp_replace(regexp_replace("
    + BASIC_CLEAN_SQL.format(x="comment")
    + ", '[/(){}\\[\\]\\|@,;]', ' ', 'g'), '[^0-9a-z #+_]', '', 'g')), ' {2,}', ' ', 'g') AS comment FROM comments"
)


def _append_sql(context: str) -> str:
    return (
        "SELECT DISTINCT comment_id, CASE WHEN comment IS NULL THEN NULL "
        f"WHEN {context} IS NULL THEN comment ELSE comment || {context} END AS comment FROM comments"
    )


APPEND_SUBREDDIT_SQL = _append_sql("subreddit")
APPEND_PARENT_SQL = _append_sql("parent_comment")
APPEND_AUTHOR_SQL = _append_sql("author")
TEXTS_AS_COMMENTS_SQL = (
    "SELECT text_id, 0 AS label, text AS comment, '' AS author, '' AS subreddit, CAST(NULL AS INTEGER) AS score, "
    "CAST(NULL AS INTEGER) AS ups, CAST(NULL AS INTEGER) AS downs, '' AS date, '' AS created_utc, "
    "'' AS parent_comment FROM incoming_texts"
)
EXPLODE_WORDS_SQL = (
    "SELECT comment_id, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos, unnest(w) AS word "
    f"FROM (SELECT comment_id, {SPACE_WORDS_SQL} AS w FROM ({NON_BLANK_COMMENTS_SQL}))"
)
WORD_FREQUENCIES_SQL = (
    f"SELECT word, count(*) AS n FROM (SELECT unnest({SPACE_WORDS_SQL}) AS word FROM ({NON_BLANK_COMMENTS_SQL})) "
    "GROUP BY word"
)
FREQUENT_VOCABULARY_SQL = f"SELECT word FROM ({WORD_FREQUENCIES_SQL}) WHERE n > 10"
CLASS_BALANCE_SQL = (
    "SELECT count(*) AS n_total, count(*) FILTER (WHERE label = 1) AS n_positive, "
    f"count(*) - count(*) FILTER (WHERE label = 1) AS n_negative FROM ({VALID_COMMENTS_SQL})"
)
CLASS_BALANCE_BY_SUBREDDIT_SQL = (
    "SELECT subreddit, count(*) AS n_total, count(*) FILTER (WHERE label = 1) AS n_positive, "
    f"count(*) - count(*) FILTER (WHERE label = 1) AS n_negative FROM ({VALID_COMMENTS_SQL}) GROUP BY subreddit"
)
CLASS_EXAMPLES_SQL = (
    "SELECT DISTINCT comment_id, label, comment FROM (SELECT comment_id, label, comment, "
    f"dense_rank() OVER (PARTITION BY label ORDER BY comment_id) AS r FROM ({VALID_COMMENTS_SQL})) WHERE r <= 75"
)
CORPUS_STATISTICS_REPORT_SQL = (
    "SELECT c.label, c.n_comments, sum(c.n_comments) OVER () AS n_total, "
    "c.n_comments / sum(c.n_comments) OVER () AS share, e.examples "
    f"FROM (SELECT label, count(*) AS n_comments FROM ({VALID_COMMENTS_SQL}) GROUP BY label) c "
    f"LEFT JOIN (SELECT label, list_sort(list(comment)) AS examples FROM ({CLASS_EXAMPLES_SQL}) GROUP BY label) e "
    "ON c.label = e.label"
)
QUARANTINE_BAD_ROWS_SQL = (
    "SELECT DISTINCT comment_id, reason, label, comment FROM (SELECT comment_id, label, comment, CASE "
    "WHEN comment IS NULL THEN 'null_text' WHEN replace(comment, ' ', '') = '' THEN 'blank_text' "
    "WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label' END AS reason FROM comments) "
    "WHERE reason IS NOT NULL"
)
# Model tokens: Java-lower-cased text split at each whitespace character,
# trailing empty tokens dropped.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
TOKENS_SQL = (
    "CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, " + _WS + ") = '' THEN CAST([] AS VARCHAR[]) "
    "ELSE regexp_split_to_array(rtrim({x}, " + _WS + "), '[ \\t\\n\\x0b\\f\\r]') END"
)


def tokens_sql(col: str = "comment") -> str:
    return TOKENS_SQL.format(x=JAVA_LOWER_SQL.format(x=col))


def ngrams_sql(tokens: str, n: int) -> str:
    return (
        f"list_transform(range(1, len({tokens}) - {n} + 2), "
        f"lambda i: array_to_string({tokens}[i:i + {n - 1}], ' '))"
    )


FREQUENT_NGRAMS_SQL = (
    f"SELECT ngram, count(*) AS n_occurrences FROM (SELECT unnest({ngrams_sql('t', 2)}) AS ngram "
    f"FROM (SELECT {tokens_sql()} AS t FROM ({NON_BLANK_COMMENTS_SQL}))) GROUP BY ngram HAVING count(*) > 10"
)
WORD2VEC_VOCABULARY_SQL = (
    f"SELECT token, count(*) AS n_occurrences FROM (SELECT unnest({tokens_sql()}) AS token "
    f"FROM ({VALID_COMMENTS_SQL})) GROUP BY token HAVING count(*) >= 5"
)

VOCABULARY_DRIFT_SQL = f"""
WITH known AS (SELECT DISTINCT unnest({tokens_sql("comment")}) AS token FROM ({VALID_COMMENTS_SQL})),
texts AS (
  SELECT DISTINCT text_id, date_trunc('month', posted_at)::DATE AS month, text FROM incoming_texts
  WHERE replace(text, ' ', '') <> ''
),
used AS (SELECT month, unnest({tokens_sql("text")}) AS token FROM texts),
words AS (
  SELECT month, count(*) AS n_tokens, count(*) FILTER (WHERE token NOT IN (SELECT token FROM known)) AS n_unknown
  FROM used GROUP BY month
)
SELECT month, n_texts, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_unknown, 0) AS n_unknown,
  n_unknown / n_tokens AS unknown_share
FROM (SELECT month, count(*) AS n_texts FROM texts GROUP BY month) LEFT JOIN words USING (month)
"""
