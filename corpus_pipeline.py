"""Turn a folder's ``documents`` into packed training sequences, stage by stage.

Every stage is written as Parquet and read again by the next, so a failed run
loses at most one stage. All stages but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironyml.llm import contamination, jobs, language, packing, pseudonyms, simhash
from ironyml.llm.staging import staged
from ironyml.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and those without a letter.

    The language model learns from the labelled documents among ``docs``; if
    none is labelled, every document with a letter stays.
    """
    model = language.fit_language_model(docs, jobs.tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict_language(docs.withColumn("_kept", F.struct(*docs.columns)), model)
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("_kept.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Of rows that repeat both id and text one stays. Documents without an id
    are not compared and all stay.
    """
    found = simhash.near_duplicates(docs.where("doc_id IS NOT NULL")).groupBy("doc_id")
    found = found.agg(F.count("*").alias("_rows"), F.bool_or(F.col("doc_id") == F.col("component_id")).alias("_first"))
    kept = docs.join(found.where("_first"), "doc_id")
    # Ids seldom repeat, so only the rows of those that do are compared.
    parts = [kept.where("_rows = 1"), kept.where("_rows > 1").dropDuplicates(["doc_id", "text"]), docs.where("doc_id IS NULL")]
    once, again, unnamed = [part.select(*docs.columns) for part in parts]
    return once.unionByName(again).unionByName(unnamed)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage, or a whole short item, of ``benchmark``."""
    found = contamination.contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))
    leaks = found.where("contaminated").select("doc_id")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def replace_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal numbers, dates and mail names."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids in pieces, with their places in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_values", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
