"""The corpus operators applied to a folder's whole tables.

Every job takes ``(spark, table_root)`` and returns one row for each document
or page (packing: for each piece), with digests that let results be compared
without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironyml.llm import alignment, contamination, language, packing, passages, pseudonyms, quality, ranking, shards, simhash, substrings, token_files, trust
from ironyml.llm.staging import staged
from ironyml.sources.store import new_run_id, slug, workspace
from ironyml.sources.tables import read_table

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SHARDS = 40


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret from ``ironyml.pseudonym.key``; a fixed public one if unset, for trials only."""
    return spark.conf.get("ironyml.pseudonym.key", "trial")


def page_verdicts(spark: SparkSession, table_root: str) -> DataFrame:
    """Allow or block every page by address rules and link trust."""
    return trust.judge_pages(read_table(spark, table_root, "pages"), URL_RULES)


def document_quality(spark: SparkSession, table_root: str) -> DataFrame:
    """Text statistics, quality probability and verdict of every document."""
    judged = quality.judge_quality(read_table(spark, table_root, "documents"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*columns, "quality")


def pseudonymised_documents(spark: SparkSession, table_root: str) -> DataFrame:
    """Every document with its personal values replaced, and their number."""
    docs = read_table(spark, table_root, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def near_duplicate_groups(spark: SparkSession, table_root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, table_root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_substrings(spark: SparkSession, table_root: str) -> DataFrame:
    """Bytes of every document that lie in strings of 100 bytes seen earlier."""
    return substrings.remove_repeated_substrings(read_table(spark, table_root, "documents")).drop("kept")


def repeated_passages(spark: SparkSession, table_root: str) -> DataFrame:
    """Words of every document that lie in passages of 35 words found elsewhere too."""
    return passages.remove_repeated_passages(read_table(spark, table_root, "documents")).drop("text")


def document_languages(spark: SparkSession, table_root: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of them."""
    docs = read_table(spark, table_root, "documents")
    model = language.fit_language_model(
        docs.where(~language.held_out(F.col("doc_id"))), tokenizer_file("piece_bpe_32k.model")
    )
    held_out = language.held_out(F.col("doc_id")).alias("held_out")
    found = language.predict_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out, "lang_pred", "score")


def packed_pieces(spark: SparkSession, table_root: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return packing.pack_documents(read_table(spark, table_root, "documents"), tokenizer_file("word_bpe_49k.json"))


def sharded_documents(spark: SparkSession, table_root: str) -> DataFrame:
    """Shard and place of every document, shards holding near equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, table_root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shards.shard_rows(rows, "doc_id", "size", SHARDS, workspace(spark, "slot-maps", slug(table_root)))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def benchmark_leaks(spark: SparkSession, table_root: str) -> DataFrame:
    """Benchmark words and items that every document holds."""
    found = contamination.contaminated_documents(
        read_table(spark, table_root, "documents"), read_table(spark, table_root, "benchmark")
    )
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def stored_token_ids(spark: SparkSession, table_root: str) -> DataFrame:
    """Every document's place and token count in compressed id files, read back from them."""
    path = workspace(spark, "token-ids", new_run_id())
    token_files.write_token_ids(read_table(spark, table_root, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_ids(spark, path)


def aligned_tokens(spark: SparkSession, table_root: str) -> DataFrame:
    """How every document's tokens line up under two vocabularies, and how usual its token pairs are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = staged(alignment.align_tokens(read_table(spark, table_root, "documents"), *files), "aligned-tokens")
    return alignment.rate_alignments(aligned, alignment.count_links(aligned))


def ranked_documents(spark: SparkSession, table_root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return ranking.rank_documents(read_table(spark, table_root, "documents"), read_table(spark, table_root, "benchmark"))
