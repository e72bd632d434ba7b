"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written before the next stage reads it, so a failed stage can be run again by
itself.  All but the last return documents: the same columns, fewer or more
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostelry.llm import mixing, packing, quality_rules, simhash
from hostelry.llm.pieces import vocabulary_file
from hostelry.llm.queries import TOKENIZER
from hostelry.session import materialize


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failed lines, and documents that fail as a whole."""
    return quality_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents so that sources reach their weights."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequences of 2048 ids."""
    return packing.pack_documents(docs, vocabulary_file(TOKENIZER))


STAGES = [("quality rules", clean), ("near duplicates", drop_near_duplicates), ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
