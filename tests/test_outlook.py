"""Booking pace and occupancy forecast."""

import datetime as dt
import os
from decimal import Decimal

from helpers import bundle
from pyspark.sql import functions as F

from hostelry import jobs
from hostelry.plans import outlook


def made(i, created, arrives, cancelled=None, status="confirmed"):
    """A made-up booking of three nights for 300.00."""
    return {"id": i, "booking_ref": f"BK-{i}", "created_at": created, "check_in_date": arrives, "total_amount": Decimal(300),
            "check_out_date": arrives + dt.timedelta(days=3), "status": status, "cancelled_at": cancelled}


def test_pace_rebuilds_past_states(spark):
    at = lambda month, day: dt.datetime(2023, month, day, 12)
    april = dt.date(2023, 4, 20)
    rows = [made(1, dt.datetime(2022, 5, 5), april), made(2, at(2, 28), april, at(3, 31), "cancelled"),
            made(3, at(2, 3), april, at(2, 9), "cancelled"), made(4, at(3, 1), april, None, "cancelled"),
            made(5, None, april), made(6, at(5, 2), april), made(7, at(3, 2), april, at(3, 3), None)]
    got = outlook.booking_pace(bundle(spark, bookings=rows)).orderBy("observed_on").collect()
    assert [(r.observed_on.month, r.bookings, r.nights) for r in got] == [(1, 1, 3), (2, 2, 6), (3, 2, 6), (4, 2, 6)]


def test_forecast_is_close_and_ignores_later_bookings(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    got = {r.night: r.rooms_forecast for r in jobs.occupancy_forecast(spark, folder).collect()}
    assert len(got) == 366 and min(got.values()) >= 0
    sold = {r.night: r.rooms_sold for r in jobs.nightly_occupancy(spark, folder, "2024-01-01", "2024-06-30").collect()}
    assert sum(abs(got[night] - n) for night, n in sold.items()) <= 0.12 * sum(sold.values())
    bookings = spark.read.parquet(f"{folder}/bookings.parquet")
    early = outlook.occupancy_forecast(bundle(spark).override(bookings=bookings.filter(F.col("check_in_date") < "2024-01-01")))
    assert {r.night: r.rooms_forecast for r in early.collect()} == got


def test_forecast_without_bookings(spark):
    assert {r.rooms_forecast for r in outlook.occupancy_forecast(bundle(spark, bookings=[])).collect()} == {0.0}
