"""Distributed positions equal a single sorted pass; paging follows the limits."""

from pyspark.sql import functions as F

from hostelry.operators.ranking import first_page, global_position, listed, paginate


def test_global_position_matches_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    got = global_position(df, [F.col("k").desc(), F.col("id")], partitions=7).collect()
    expected = sorted(((r.k, r.id) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [(r.k, r.id) for r in sorted(got, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in got) == list(range(1, 5001))


def test_paginate_caps_and_defaults(spark):
    df = global_position(spark.range(0, 450), [F.col("id")])
    page = paginate(df, page=3, limit=500).collect()
    assert sorted(r.position for r in page) == list(range(201, 301))
    assert sorted(r.position for r in paginate(df, page=0, limit="x").collect()) == list(range(1, 21))


def test_positions_are_unique_beyond_the_sampled_rows(spark):
    """More rows than range partitioning samples, with columns besides the sort keys."""
    df = spark.range(0, 60000, numPartitions=6).select(
        F.xxhash64("id").alias("k"), "id", F.concat(F.lit("payload "), F.col("id")).alias("text"))
    got = global_position(df, [F.col("k"), F.col("id")], partitions=16)
    assert got.select("position").distinct().count() == 60000
    assert got.agg(F.max("position")).first()[0] == 60000


def test_one_page_equals_the_whole_list(spark):
    df = spark.range(0, 450).select("id", (F.col("id") * 7919 % 100).alias("k"), F.lit("long note").alias("note"))
    order = [F.desc("k"), F.asc("id")]
    whole = listed(df, order, "id")
    plan = first_page(df, order, 3, 20, "id")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for page, limit in ((1, 20), (3, 500), (0, "x"), (9, 60), (5, 100)):
        one = first_page(df, order, page, limit, "id")
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, paginate(whole, page, limit).collect()))
    assert whole.columns == ["position", "id"]
