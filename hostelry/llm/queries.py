"""Jobs over a folder of tables: each applies one operator to its whole table.

Every function takes ``(spark, folder)``.  Tokenizer and vocabulary files come
from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm import (embedding_dedup, fill_middle, importance, lattice_lm, mixing, packing,
                          quality_rules as rules, repeated_text, simhash, token_counts, url_filter)
from hostelry.llm.pieces import vocabulary_file

TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"

#: Hosts and paths with a settled verdict; the longest that fits a URL wins.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return rules.judge_documents(_table(spark, folder, "documents")).drop("cleaned_text")


def lattice_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the subword lattice."""
    return lattice_lm.score_documents(_table(spark, folder, "documents"), vocabulary_file(PIECES))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), vocabulary_file(TOKENIZER))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block verdict of every page's URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary_file(PIECES))


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return mixing.mix_sizes(_table(spark, folder, "documents"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and checksums of every document's fill-in-the-middle text, and of the text restored from it."""
    moved = fill_middle.restore(fill_middle.fill_in_middle(_table(spark, folder, "documents")))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2("restored", 256).alias("restored_sha256"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because they occurred before, and a checksum of the kept text."""
    kept = repeated_text.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document, and its rank if it is drawn towards the benchmark's texts."""
    return importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
