"""Mixing sources to target weights by repeating or thinning their documents.

Each source's share of the mix follows its weight, up to a number of
repetitions; what a full source cannot take is shared again by weight.  A
document is then taken floor(rate) times, and once more with a probability
equal to the rest, decided by a hash of its id so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.llm.text import words
from hostelry.operators.ranking import global_position
from hostelry.session import materialize


def word_count(text: str = "text"):
    return F.size(words(F.col(text))).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most_repeats: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` for a table of ``(source, size)`` rows.

    Sources in code-point order, null last, take the weights in turn.  The
    targets add up to ``share`` of all sizes unless every source is full.
    The level at which sources fill up is found from two sums a round, however
    many sources there are.
    """
    sources = sized.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    ranked = global_position(sources, [F.col("source").asc_nulls_last()], "position")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    table = materialize(ranked.select("source", "source_size", weight.cast("double").alias("weight"),
                                      (F.col("source_size") * most_repeats).alias("most")), "source-sizes")
    wanted = share * (table.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, None
    while level != before:
        full = F.col("most") < F.lit(level) * F.col("weight")
        taken, open_weight = table.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, (wanted - (taken or 0)) / open_weight if open_weight else float("inf")
        level = max(level, before)
    return table.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``source``) and ``source_size``, ``target`` and ``copies``."""
    goal = targets.select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(1 << 52)) / float(1 << 52)
    return (docs.join(goal, docs["source"].eqNullSafe(goal["_source"])).drop("_source")
            .withColumn("copies", (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")))


def mix_sizes(docs: DataFrame, seed: int = 0, **mix) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, copies, taken.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  Sizes are words; a null text has none.  Null is a source of its
    own.  Rows that share a ``doc_id`` are taken equally often.
    """
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    return with_copies(sized, source_targets(sized, **mix), seed).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0, **mix) -> DataFrame:
    """The mixed documents themselves, each row as often as it is taken, all columns kept."""
    targets = source_targets(docs.select("source", word_count().alias("size")), **mix)
    rows = with_copies(docs.select(F.struct("*").alias("row"), "doc_id", "source"), targets, seed)
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
