"""Reading, conforming and writing table snapshots.

A snapshot is a folder holding one dataset per table, ``<root>/<table>.<fmt>``
(a Parquet file or a folder of part files).  ``Tables`` opens them lazily, so a
job only scans the tables and columns its plan needs; Catalyst prunes the
columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.session import materialize, prepare
from hostelry.sources.schemas import EXPORTED, TABLES, struct_type


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
               declared: bool = False) -> DataFrame:
    """Scan one table of a snapshot.

    With ``declared`` the declared schema is imposed on the reader (needed for
    JSON, useful to fail fast on a drifted Parquet export); otherwise the
    file's own schema is used.
    """
    reader = spark.read.format(fmt)
    if declared or fmt != "parquet":
        reader = reader.schema(struct_type(table))
    return reader.load(f"{root.rstrip('/')}/{table}.{fmt}")


class Tables:
    """The tables of one snapshot, opened on first use.

    Each table is opened once per bundle, so plans that use a table twice
    share one scan node and Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", declared: bool = False):
        self.spark = prepare(spark)
        self.root = root
        self.fmt = fmt
        self.declared = declared
        self._frames: dict[str, DataFrame] = {}
        self._steps: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in TABLES:
            raise AttributeError(table)
        if table not in self._frames:
            self._frames[table] = read_table(self.spark, self.root, table, self.fmt, self.declared)
        return self._frames[table]

    def override(self, **frames: DataFrame) -> "Tables":
        """A bundle that sees the given frames in place of stored tables."""
        other = Tables.__new__(Tables)
        other.spark, other.root, other.fmt, other.declared = self.spark, self.root, self.fmt, self.declared
        other._frames, other._steps = {**self._frames, **frames}, {}
        return other

    def once(self, step: Callable[["Tables"], DataFrame]) -> DataFrame:
        """The rows of ``step``, written on first use and read by all that ask for them."""
        name = step.__name__
        if name not in self._steps:
            self._steps[name] = materialize(step(self), name.replace("_", "-"))
        return self._steps[name]

    @property
    def settled_bookings(self) -> DataFrame:
        """Conformed bookings; an override by this name is taken as it is.

        Conforming a state twice would fill in defaults where a command had
        cleared a column.
        """
        settled = self._frames.get("settled_bookings")
        return settled if settled is not None else conform(self.bookings, "bookings")

    @property
    def payments_once(self) -> DataFrame:
        """Payments with rows that were sent twice kept once (copies share an id)."""
        return self.payments.dropDuplicates(["id"])


def load_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> Tables:
    return Tables(spark, root, fmt)


def _default_literal(col) -> Column:
    if col.type.startswith("decimal"):
        return F.lit(col.default).cast(col.type)
    return F.lit(col.default).cast(col.type)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast a table to its declared schema and fill declared defaults.

    Columns absent from the input become typed NULLs (or their default).
    Text is passed through unchanged.  Bookings also get the derived
    ``nights`` (days from check-in to check-out, zero or negative kept) and
    ``balance_due`` (total minus paid, after defaults).
    """
    present = set(df.columns)
    exprs = []
    for col in TABLES[table]:
        value = F.col(col.name).cast(col.type) if col.name in present else F.lit(None).cast(col.type)
        if col.default is not None:
            value = F.coalesce(value, _default_literal(col))
        exprs.append(value.alias(col.name))
    out = df.select(*exprs)
    if table == "bookings":
        out = out.withColumn("nights", F.datediff("check_out_date", "check_in_date")).withColumn(
            "balance_due", (F.col("total_amount") - F.col("amount_paid")).cast("decimal(11,2)"))
    return out


def typed(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the declared columns of ``table``, ready to be stored as its rows."""
    return conform(df, table).select(*(c.name for c in TABLES[table]))


def write_snapshot(tables: dict[str, DataFrame], root: str, fmt: str = "parquet",
                   partition_by: dict[str, list[str]] | None = None) -> None:
    """Write each frame to ``<root>/<table>.<fmt>``; ``root`` must be a new folder."""
    partition_by = partition_by or {}
    for name, df in tables.items():
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by.get(name):
            writer = writer.partitionBy(*partition_by[name])
        writer.save(f"{root.rstrip('/')}/{name}.{fmt}")


def conformed(t: Tables, table: str) -> DataFrame:
    return conform(getattr(t, table), table)


def exported_tables() -> list[str]:
    return list(EXPORTED)
