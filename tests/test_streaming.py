"""Streams equal their batch twins, across micro-batches and a restart."""

import datetime as dt
import os
import random
import tempfile
import time
from decimal import Decimal

from helpers import frame
from test_postings import booking, command
from hostelry.plans import reports
from hostelry.plans.bookings import replay_booking_commands
from hostelry.plans.history import booking_versions
from hostelry.sources.snapshot import Tables
from hostelry.streaming import live


def test_revenue_stream_equals_batch_after_restart(spark, sf01):
    work = tempfile.mkdtemp(prefix="hostelry-stream-")
    src = os.path.join(work, "payments")
    os.makedirs(src)
    df = spark.read.parquet(os.path.join(sf01, "payments.parquet"))
    rows = df.collect()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], df.schema).coalesce(1).write.parquet(os.path.join(src, "a"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    live.stream_revenue_daily(spark, os.path.join(src, "*"), out, ckpt, files_per_batch=1)
    spark.createDataFrame(rows[half:], df.schema).coalesce(1).write.parquet(os.path.join(src, "b"))
    got = live.stream_revenue_daily(spark, os.path.join(src, "*"), out, ckpt, files_per_batch=1)
    t = Tables(spark, sf01)
    want = reports.revenue_daily(t, "1900-01-01", "2100-01-01")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_booking_state_over_many_batches_and_a_restart(spark, tmp_path, monkeypatch):
    """Made-up commands: cleared columns stay cleared, resent ones are refused, and the result equals one replay."""
    monkeypatch.setattr(live, "MERGE_EVERY", 2)
    stays = [booking(i) for i in range(1, 5)]
    parts = [
        [command(1, "update_booking", 1, status=None, is_vip=None, room_id=None), command(2, "check_in", 2, room_id=8)],
        [command(3, "check_in", 1, room_id=4), command(4, "payment", 2, amount=30, method="cash")],
        [command(2, "check_in", 2, room_id=8), command(5, "check_out", 2), command(6, "cancel", 99)],
        [command(7, "no_show", 3), command(8, "discount", 1, discount_amount=10)],
        [command(9, "cancel", 3), command(10, "set_vip", 4), command(4, "payment", 2, amount=30, method="cash")],
        [command(11, "refund", 2, amount=5), command(12, "cancel", 2)]]
    for name, rows in (("bookings", stays), ("extra_charges", [])):
        frame(spark, name, rows).write.parquet(f"{tmp_path}/snapshot/{name}.parquet")
    log = f"{tmp_path}/log"

    def arrive(part):
        frame(spark, "request_log", part).coalesce(1).write.mode("append").parquet(log)
        time.sleep(0.05)  # the files' times give their order

    def run():
        return live.stream_booking_state(spark, f"{tmp_path}/snapshot", log, f"{tmp_path}/state", f"{tmp_path}/progress", 1)

    for part in parts[:4]:
        arrive(part)
    run()
    for part in parts[4:]:
        arrive(part)
    got = run()
    whole = replay_booking_commands(Tables(spark, f"{tmp_path}/snapshot").override(
        request_log=frame(spark, "request_log", [row for part in parts for row in part])))
    assert sorted(map(tuple, got.select(*whole.columns).collect())) == sorted(map(tuple, whole.collect()))
    first = got.filter("booking_id = 1").first()
    assert (first.status, first.room_id, first.is_vip) == (None, None, None)
    outcomes = spark.read.parquet(f"{tmp_path}/state/outcomes")
    assert sorted(r.seq for r in outcomes.filter("reject_reason = 'stale'").collect()) == [2, 4]
    assert outcomes.filter("reject_reason = 'unknown_booking'").count() == 1


def test_free_rooms_follow_the_log(spark, tmp_path):
    """Made-up commands in two batches with a restart between; each night's count is worked out by hand."""
    night = dt.date(2024, 7, 1)
    snapshot = {"bookings": [booking(1, room_id=1), booking(2, room_id=2), booking(3, room_id=None)], "extra_charges": [],
                "rooms": [{"id": i, "room_type_id": 1, "status": "available", "is_active": True} for i in range(1, 6)],
                "guests": [{"id": 7, "email": "g@x.org"}], "room_types": [{"id": 1, "base_price": Decimal(10)}],
                "housekeeping_tasks": [], "maintenance_requests": []}
    for name, rows in snapshot.items():
        frame(spark, name, rows).write.parquet(f"{tmp_path}/snapshot/{name}.parquet")
    desk = {"first_name": "A", "last_name": "B", "room_type_id": 1, "check_in_date": "2024-07-02", "check_out_date": "2024-07-03"}
    parts = [[command(1, "guest_cancel", None, booking_ref="BK-20240601-00001", email="g@x.org"),
              command(2, "room_status", 5, status="out_of_order"), command(3, "desk_booking", None, room_id=4, **desk)],
             [command(3, "desk_booking", None, room_id=4, **desk), command(4, "check_in", 3, room_id=3),
              command(5, "update_booking", 2, check_out_date="2024-07-04"), command(6, "desk_booking", None, **desk)]]
    want = [[(night, 4, 1, 3), (night + dt.timedelta(1), 4, 1, 3), (night + dt.timedelta(2), 4, 0, 4)],
            [(night, 4, 2, 2), (night + dt.timedelta(1), 4, 2, 2), (night + dt.timedelta(2), 4, 1, 3)]]
    for part, expected in zip(parts, want):
        frame(spark, "request_log", part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        got = live.stream_availability(spark, f"{tmp_path}/snapshot", f"{tmp_path}/log", f"{tmp_path}/state",
                                       f"{tmp_path}/progress", "2024-07-01", "2024-07-03")
        assert sorted(tuple(r)[1:] for r in got.collect()) == expected
