"""Typed access to the parsed request body ``b`` (a ``map<string,string>``).

"Given" means present with a non-null value.  Numeric text and JSON numbers
are read with ``try_cast``, so a malformed value is simply not given.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _b(b: Column | None) -> Column:
    return F.col("b") if b is None else b


def raw(key: str, b: Column | None = None) -> Column:
    """The body value as text; NULL when absent or JSON null."""
    return F.try_element_at(_b(b), F.lit(key))


def has_key(key: str, b: Column | None = None) -> Column:
    return F.coalesce(F.map_contains_key(_b(b), F.lit(key)), F.lit(False))


def given(key: str, b: Column | None = None) -> Column:
    return raw(key, b).isNotNull()


def non_empty(key: str, b: Column | None = None) -> Column:
    """Given and not empty after trimming."""
    return F.coalesce(F.length(F.trim(raw(key, b))) > 0, F.lit(False))


def text(key: str, b: Column | None = None) -> Column:
    return raw(key, b)


def number(key: str, b: Column | None = None, typ: str = "decimal(38,10)") -> Column:
    return raw(key, b).try_cast(typ)


def money(key: str, b: Column | None = None) -> Column:
    """A money amount rounded half-up to cents."""
    return F.round(raw(key, b).try_cast("decimal(38,10)"), 2).cast("decimal(20,2)")


def long(key: str, b: Column | None = None) -> Column:
    return raw(key, b).try_cast("bigint")


def integer(key: str, b: Column | None = None) -> Column:
    return raw(key, b).try_cast("int")


def flag(key: str, b: Column | None = None) -> Column:
    """True only for JSON true (or the text 'true')."""
    return F.coalesce(raw(key, b) == F.lit("true"), F.lit(False))


def boolean(key: str, b: Column | None = None) -> Column:
    """JSON true/false as a boolean; anything else NULL."""
    v = raw(key, b)
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def date(key: str, b: Column | None = None) -> Column:
    """A strict ``yyyy-MM-dd`` calendar date, else NULL."""
    v = raw(key, b)
    return F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).cast("date"))
