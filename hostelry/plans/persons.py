"""One guest record per person: merges linked records and points other tables at the one that stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.plans.analytics import guest_identity_clusters
from hostelry.plans.postings import Output
from hostelry.sources.snapshot import Tables

#: Columns that name a guest, by table.
REFERENCES = {"bookings": "guest_id", "payments": "guest_id", "lost_found": "linked_guest_id"}


def merge_guests(t: Tables, out: Output) -> DataFrame:
    """One row per person: the record that stays, how many others it takes in, and its bookings.

    Writes the merged ``guests``, the tables that name guests with the new ids,
    and ``replaced_guests``: each removed id with the id that replaces it.
    """
    persons = t.once(guest_identity_clusters).select(F.col("guest_id").alias("id"), F.col("cluster_id").alias("person"))
    guests = out.write("guests", _merged(t.guests, persons))
    replaced = out.write("replaced_guests", persons.filter("id <> person").select(
        F.col("id").alias("removed_id"), F.col("person").alias("guest_id")))
    written = {name: out.write(name, _repointed(getattr(t, name), column, replaced)) for name, column in REFERENCES.items()}

    taken_in = replaced.groupBy("guest_id").agg(F.count(F.lit(1)).alias("merged"))
    stays = written["bookings"].groupBy("guest_id").agg(F.count(F.lit(1)).alias("bookings"))
    return (guests.withColumnRenamed("id", "guest_id").join(taken_in, "guest_id", "left").join(stays, "guest_id", "left")
            .select("guest_id", F.coalesce("merged", F.lit(0)).alias("merged"), "first_name", "last_name", "email", "phone",
                    "id_type", "id_number", "is_vip", F.coalesce("bookings", F.lit(0)).alias("bookings")))


def _merged(guests: DataFrame, persons: DataFrame) -> DataFrame:
    """One row per person, each column from the lowest id that has it filled; the identity document comes as a whole."""
    def first(value: Column, filled: Column) -> Column:
        return F.coalesce(F.min_by(value, F.when(filled, F.col("id"))), F.min_by(value, "id"))

    document = F.struct("id_type", "id_number")
    columns = [first(F.col(c), F.length(F.trim(F.col(c).cast("string"))) > 0).alias(c) for c in guests.columns
               if c not in ("id", "id_type", "id_number", "is_vip")]
    merged = guests.join(persons, "id").groupBy("person").agg(
        *columns, first(document, F.col("id_type").isNotNull() & F.col("id_number").isNotNull()).alias("_document"),
        F.coalesce(F.bool_or("is_vip"), F.lit(False)).alias("is_vip"))
    return merged.withColumnRenamed("person", "id").select("*", "_document.*").select(*guests.columns)


def _repointed(rows: DataFrame, column: str, replaced: DataFrame) -> DataFrame:
    new = replaced.select(F.col("removed_id").alias(column), F.col("guest_id").alias("_stays"))
    return rows.join(new, column, "left").withColumn(column, F.coalesce("_stays", column)).select(*rows.columns)
