"""Small table builders for tests."""

from hostelry.sources.schemas import TABLES, struct_type
from hostelry.sources.snapshot import Tables


def frame(spark, table, rows):
    cols = [c.name for c in TABLES[table]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], struct_type(table))


def bundle(spark, **tables):
    t = Tables(spark, "/nonexistent-snapshot")
    return t.override(**{name: frame(spark, name, rows) for name, rows in tables.items()})


def rows(df, order=None):
    out = [r.asDict(recursive=True) for r in df.collect()]
    return sorted(out, key=lambda r: tuple(str(r[k]) for k in (order or sorted(r)))) if out else out
