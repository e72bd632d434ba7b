"""How bookings build up, where they come from, and how many rooms coming nights will sell."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostelry.plans.analytics import SOLD
from hostelry.plans.reports import _d
from hostelry.sources.snapshot import Tables

YEAR, WEEK = 365.25, 7.0
#: Sine and cosine pairs per year and per week; a week's shape needs no second pair.
CYCLES = [(YEAR, 1), (YEAR, 2), (WEEK, 1)]


def booking_pace(t: Tables, start: str = "2023-01-31", end: str = "2024-06-30") -> DataFrame:
    """Bookings on the books per arrival month at each month end from ``start`` to ``end``.

    A booking counts from the month end after its creation until that after its
    cancellation, so a running sum over plus and minus rows rebuilds every past
    state.  Bookings made and cancelled within a month never show.
    """
    first, last = (F.lit(day).cast("date") for day in (start, end))
    cancelled = F.coalesce(F.col("status") == "cancelled", F.lit(False))
    made = t.bookings.filter(F.col("created_at").isNotNull() & ~(cancelled & F.col("cancelled_at").isNull())).select(
        F.trunc("check_in_date", "month").alias("arrival_month"),
        F.greatest(F.last_day(F.to_date("created_at")), first).alias("_from"),
        F.when(cancelled, F.greatest(F.last_day(F.to_date("cancelled_at")), first)).alias("_until"),
        F.datediff("check_out_date", "check_in_date").cast("bigint").alias("nights"),
        F.col("total_amount").cast("decimal(20,2)").alias("value"))
    made = made.filter("_until IS NULL OR _until > _from")
    changes = made.select("arrival_month", F.inline(F.array(
        F.struct(F.col("_from").alias("observed_on"), F.lit(1).alias("sign")),
        F.struct(F.col("_until").alias("observed_on"), F.lit(-1).alias("sign")))), "nights", "value")
    changes = changes.filter("observed_on IS NOT NULL").groupBy("arrival_month", "observed_on").agg(
        F.sum("sign").alias("bookings"), F.sum(F.col("nights") * F.col("sign")).alias("nights"),
        F.sum(F.col("value") * F.col("sign")).alias("value"))
    months = F.sequence(F.trunc(first, "month"), F.trunc(F.least(last, F.last_day("arrival_month")), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    days = (changes.select("arrival_month").distinct().filter(F.last_day("arrival_month") >= first)
            .select("arrival_month", F.explode(F.transform(months, F.last_day)).alias("observed_on")))
    so_far = Window.partitionBy("arrival_month").orderBy("observed_on")
    return days.join(changes, ["arrival_month", "observed_on"], "left").select(
        "arrival_month", "observed_on", F.sum("bookings").over(so_far).cast("bigint").alias("bookings"),
        F.sum("nights").over(so_far).cast("bigint").alias("nights"),
        F.sum("value").over(so_far).cast("decimal(20,2)").alias("booked_value")).filter("bookings > 0")


def room_revenue_by_source(t: Tables) -> DataFrame:
    """Bookings, nights and booked value per source and arrival month, with the source's share of the month."""
    counted = t.bookings.filter(~F.col("status").isin("cancelled", "no_show"))
    per_source = counted.groupBy(F.trunc("check_in_date", "month").alias("month"),
                                 F.coalesce("source", F.lit("website")).alias("source")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(F.datediff("check_out_date", "check_in_date")).cast("bigint").alias("nights"),
        F.sum("total_amount").cast("decimal(20,2)").alias("booked_value"))
    whole = F.sum("booked_value").over(Window.partitionBy("month"))
    return per_source.withColumn("value_share", F.when(whole != 0, F.col("booked_value").cast("double") / whole.cast("double")))


def occupancy_forecast(t: Tables, as_of: str = "2024-01-01", end: str = "2024-12-31") -> DataFrame:
    """Rooms sold on each night from ``as_of`` to ``end``, learned from the nights before.

    Only stays that began before ``as_of`` are read.  Yearly and weekly waves
    are fitted to the rooms sold per past night, a table of one row a night.
    The first four weeks are left out: guests who arrived before the records
    start are missing there.  Less than a year of nights gives their mean, and
    no nights give 0.
    """
    first = _d(as_of)
    stays = t.bookings.filter(F.col("status").isin(SOLD) & (F.col("check_in_date") < F.lit(first))
                              & (F.col("check_out_date") > F.col("check_in_date")))
    last_night = F.least(F.date_sub("check_out_date", 1), F.lit(first) - F.expr("INTERVAL 1 DAY"))
    sold = {r["night"]: r["n"] for r in stays.select(F.explode(F.sequence("check_in_date", last_night.cast("date"))).alias("night"))
            .groupBy("night").agg(F.count(F.lit(1)).alias("n")).collect()}
    past = range(min(sold).toordinal() + 28, first.toordinal()) if sold else range(0)
    y = np.array([sold.get(first.fromordinal(day), 0) for day in past], dtype=float)
    coming = np.arange(first.toordinal(), _d(end).toordinal() + 1)
    if len(past) >= YEAR - 31:
        fitted = np.linalg.lstsq(_waves(np.array(past)), y, rcond=None)[0]
        forecast = np.maximum(_waves(coming) @ fitted, 0)
    else:
        forecast = np.full(len(coming), y.mean() if len(y) else 0.0)
    return t.spark.createDataFrame([(first.fromordinal(int(day)), round(float(n), 3)) for day, n in zip(coming, forecast)],
                                   "night date, rooms_forecast double")


def _waves(days: np.ndarray) -> np.ndarray:
    waves = [f(2 * math.pi * times * days / period) for period, times in CYCLES for f in (np.sin, np.cos)]
    return np.column_stack([np.ones(len(days)), *waves])


# Reference SQL (DuckDB, over views named after the tables) ----------------------------

BOOKING_PACE_SQL = """
WITH days AS (SELECT last_day(m::DATE) AS observed_on
              FROM generate_series(DATE '2023-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) g(m))
SELECT date_trunc('month', check_in_date)::DATE AS arrival_month, observed_on, COUNT(*) AS bookings,
       SUM(check_out_date - check_in_date)::BIGINT AS nights, SUM(total_amount)::DECIMAL(20,2) AS booked_value
FROM bookings JOIN days ON created_at::DATE <= observed_on AND observed_on <= last_day(check_in_date)
WHERE status IS DISTINCT FROM 'cancelled' OR cancelled_at::DATE > observed_on
GROUP BY ALL
"""

ROOM_REVENUE_BY_SOURCE_SQL = """
WITH counted AS (SELECT date_trunc('month', check_in_date)::DATE AS month, coalesce(source, 'website') AS source,
                        COUNT(*) AS bookings, SUM(check_out_date - check_in_date)::BIGINT AS nights,
                        SUM(total_amount)::DECIMAL(20,2) AS booked_value
                 FROM bookings WHERE status NOT IN ('cancelled', 'no_show') GROUP BY ALL)
SELECT *, booked_value::DOUBLE / nullif(SUM(booked_value) OVER (PARTITION BY month), 0)::DOUBLE AS value_share FROM counted
"""
