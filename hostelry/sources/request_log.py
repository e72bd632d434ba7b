"""The request log: every request that reached the back office, one row each.

Rows are ordered by ``seq``; a row sent twice repeats every column, so one row
per ``seq`` is kept.  The JSON body is parsed once into ``b``, a
``map<string,string>``: an absent key and a key holding JSON null differ
(``map_contains_key`` versus a NULL value), numbers arrive as their text, and
nested objects as JSON text.  A body that is not a JSON object parses to NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.session import materialize

BODY_MAP = "map<string,string>"

PUBLIC_OPS = ["search", "web_booking", "guest_cancel", "contact_message"]


def parse_body(df: DataFrame) -> DataFrame:
    return df.withColumn("b", F.from_json("body", BODY_MAP))


def commands(log: DataFrame, ops: Iterable[str] | str | None = None) -> DataFrame:
    """Distinct log rows of the given ops, with the parsed body in ``b``.

    The op filter is applied before the de-duplication so it reaches the
    Parquet scan.  Copies share every column, so whole rows are compared: a
    hash aggregate with map-side combining, where keeping a first row per
    ``seq`` would sort.  A log that ``parsed`` gave is only filtered.
    """
    if isinstance(ops, str):
        ops = [ops]
    if ops is not None:
        log = log.filter(F.col("op").isin(list(ops)))
    return log if "b" in log.columns else parse_body(log.distinct())


def parsed(log: DataFrame) -> DataFrame:
    """Every distinct log row with its parsed body, written once for jobs that take many kinds of commands from it.

    Rows of one op lie together in each file, so a reader of few ops skips the others.
    """
    return materialize(parse_body(log.distinct().sortWithinPartitions("op")), "parsed-log")


def valid(df: DataFrame) -> DataFrame:
    """Rows whose body is a JSON object."""
    return df.filter(F.col("b").isNotNull())
