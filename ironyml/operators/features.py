"""Feature extraction operators: tokens, n-grams, hashed counts, TF-IDF,
embeddings and label indexing.

Fitted pieces are ``pyspark.ml`` stages, so the features a recipe trains on
are exactly the ones these operators export.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, NGram, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ironyml.functions.vectors import sparse_entries
from ironyml.operators.embedding import SpreadWord2Vec

DEFAULT_NUM_FEATURES = 1 << 18
# Parts that learn in parallel. They decide the vectors, so the number is part of
# the recipe and the same on every cluster.
EMBEDDING_PARTITIONS = 16
EMBEDDING_SIZE = 100
EMBEDDING_MIN_COUNT = 5
EMBEDDING_WINDOW = 5
EMBEDDING_SEED = 1234


def tokenize(df: DataFrame, text_col: str = "comment", out_col: str = "tokens") -> DataFrame:
    """Add model tokens: the text lower-cased and split at every whitespace character."""
    return Tokenizer(inputCol=text_col, outputCol=out_col).transform(df)


def ngrams(df: DataFrame, n: int, tokens_col: str = "tokens", out_col: str = "ngrams") -> DataFrame:
    """Add the space-joined ``n``-token windows of a token column (``NGram``)."""
    return NGram(n=n, inputCol=tokens_col, outputCol=out_col).transform(df)


def hashing_stages(text_col: str, num_features: int, tokens_col: str = "tokens",
                   counts_col: str = "term_counts") -> list:
    return [
        Tokenizer(inputCol=text_col, outputCol=tokens_col),
        HashingTF(inputCol=tokens_col, outputCol=counts_col, numFeatures=num_features),
    ]


def _exploded(df: DataFrame, key: str, vec_col: str, value_name: str) -> DataFrame:
    entry = F.explode(sparse_entries(vec_col)).alias("_e")
    return df.select(key, entry).select(
        key, F.col("_e.index").alias("bucket"), F.col("_e.value").alias(value_name)
    )


def hashed_term_counts(
    df: DataFrame, key: str = "comment_id", text_col: str = "comment", num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """``key, bucket, count``: hashed bag-of-words counts, one row per used bucket.

    Buckets are ``HashingTF``'s: MurmurHash3 (x86, 32-bit, seed 42) of each
    token's UTF-8 bytes, taken non-negatively modulo ``num_features``.
    """
    stages = hashing_stages(text_col, num_features)
    counted = Pipeline(stages=stages).fit(df).transform(df.select(key, text_col))
    return _exploded(counted, key, "term_counts", "count")


def document_frequencies(
    df: DataFrame, text_col: str = "comment", num_features: int = DEFAULT_NUM_FEATURES
) -> tuple[DataFrame, int]:
    """(``bucket, df`` for every used bucket, number of rows N).

    Each row contributes each of its buckets once; rows repeat as given.
    """
    rows = df.select(text_col, F.monotonically_increasing_id().alias("_row"))
    counts = hashed_term_counts(rows, "_row", text_col, num_features)
    freq = counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return freq, df.count()


def idf_weights(
    df: DataFrame, text_col: str = "comment", num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """``bucket, df, idf``: ``idf = ln((N + 1) / (df + 1))``, as ``pyspark.ml.feature.IDF``."""
    freq, n_rows = document_frequencies(df, text_col, num_features)
    return freq.withColumn(
        "idf", F.log((F.lit(float(n_rows)) + 1.0) / (F.col("df").cast("double") + 1.0))
    )


def tfidf_pipeline(text_col: str = "comment", num_features: int = DEFAULT_NUM_FEATURES,
                   out_col: str = "features") -> Pipeline:
    return Pipeline(stages=hashing_stages(text_col, num_features) + [
        IDF(inputCol="term_counts", outputCol=out_col)
    ])


def tfidf_vectors(
    df: DataFrame, key: str = "comment_id", text_col: str = "comment", num_features: int = DEFAULT_NUM_FEATURES
) -> DataFrame:
    """``key, bucket, weight`` = count x idf, IDF fitted on all rows of ``df``.

    Unnormalised; a weight may be 0 for a bucket present in every row. Rows
    sharing a key are taken to be copies and are weighted once.
    """
    model = tfidf_pipeline(text_col, num_features).fit(df)
    distinct_rows = df.select(key, text_col).distinct()
    return _exploded(model.transform(distinct_rows), key, "features", "weight")


def word2vec_stage(
    tokens_col: str = "tokens",
    out_col: str = "features",
    window: int = EMBEDDING_WINDOW,
    min_count: int = EMBEDDING_MIN_COUNT,
    seed: int = EMBEDDING_SEED,
    num_partitions: int = EMBEDDING_PARTITIONS,
) -> SpreadWord2Vec:
    """Skip-gram embedding (100 dimensions, one iteration) averaged per text.

    Another number of partitions gives other vectors, so it is part of the recipe.
    """
    return SpreadWord2Vec(
        inputCol=tokens_col,
        outputCol=out_col,
        vectorSize=EMBEDDING_SIZE,
        minCount=min_count,
        windowSize=window,
        maxIter=1,
        seed=seed,
        numPartitions=num_partitions,
    )


def word2vec_features(
    df: DataFrame,
    key: str = "comment_id",
    text_col: str = "comment",
    window: int = EMBEDDING_WINDOW,
    min_count: int = EMBEDDING_MIN_COUNT,
    seed: int = EMBEDDING_SEED,
    num_partitions: int = EMBEDDING_PARTITIONS,
) -> DataFrame:
    """``key, features``: averaged word vectors learnt on all rows of ``df``.

    Unknown tokens count in the average's denominator; a text with no known
    token maps to zeros. ``num_partitions`` decides the
    vectors and so must not depend on the cluster.
    """
    pipe = Pipeline(stages=[
        Tokenizer(inputCol=text_col, outputCol="tokens"),
        word2vec_stage(window=window, min_count=min_count, seed=seed, num_partitions=num_partitions),
    ])
    model = pipe.fit(df.select(text_col))
    distinct_rows = df.select(key, text_col).distinct()
    return model.transform(distinct_rows).select(key, vector_to_array("features").alias("features"))


def index_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """``label, n, label_index``: labels indexed by descending frequency.

    The commonest label gets 0.0; equal counts order by the label's decimal
    text, as ``StringIndexer`` does. The window runs over the aggregated
    table, one row per distinct label.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col(label_col).cast("string"))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))
