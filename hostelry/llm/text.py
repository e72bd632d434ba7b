"""Expressions that several text operators share.

A word is a run of characters other than the six ASCII white-space characters,
so other Unicode spaces stay inside words.  Only A to Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"


def trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_SPACE))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    bare = trimmed(text)
    return F.when(bare.isNull() | (bare == ""), F.array().cast("array<string>")).otherwise(F.split(bare, SPACES))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def occurrences(text: Column, character_class: str) -> Column:
    """How many characters of the class a text holds."""
    return F.size(F.split(text, character_class)) - 1


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def settled(value: Column) -> Column:
    """``value``, marked so that a filter on it stays above the steps that compute it.

    The optimizer would otherwise copy those steps into the filter, nested
    array functions inside one another, and their cost would multiply.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def with_text_id(rows: DataFrame, name: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(rows)`` with the id column ``name`` as text inside and in its own type again after it.

    Pandas turns integers beside a null into floats, which cannot hold large ids.
    """
    kind = rows.schema[name].dataType
    return step(rows.withColumn(name, F.col(name).cast("string"))).withColumn(name, F.col(name).cast(kind))
