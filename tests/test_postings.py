"""Tables that jobs write, read back. All rows are made up for these tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from helpers import bundle

from hostelry.plans import postings

TS = dt.datetime(2024, 7, 1, 9, 0, 0)


def booking(i, **values):
    return {"id": i, "booking_ref": f"BK-20240601-0000{i}", "guest_id": 7, "room_type_id": 1, "room_id": 3,
            "check_in_date": dt.date(2024, 6, 30), "check_out_date": dt.date(2024, 7, 2),
            "total_room_cost": Decimal("200.00"), "total_amount": Decimal("220.00"), "tax_amount": Decimal("20.00"),
            "status": "confirmed"} | values


def command(seq, op, entity, **body):
    return {"seq": seq, "ts": TS + dt.timedelta(minutes=seq), "op": op, "entity_id": entity, "staff_id": 5,
            "body": json.dumps(body)}


@pytest.fixture
def run(spark, tmp_path):
    """Runs a job over bookings and a log; gives its rows and a reader of what it wrote."""
    def call(job, bookings, log, **tables):
        t = bundle(spark, **{"bookings": bookings, "request_log": log, "payments": [], "extra_charges": [],
                             "housekeeping_tasks": [], "room_types": [], "guests": []} | tables)
        got = job(t, postings.Output(str(tmp_path))).collect()
        return got, lambda name: spark.read.parquet(f"{tmp_path}/{name}.parquet").orderBy("seq" if name in (
            "rejects", "outcomes", "room_events") else "id" if name not in ("invoices",) else "booking_id").collect()
    return call


def test_payments_reach_ledger_and_booking(run):
    log = [command(1, "payment", 1, amount=50, method="card"), command(2, "payment", 1, amount="20.50", method="cash"),
           command(3, "payment", 9, amount=5, method="card"), command(4, "payment", 1, amount=0, method="card"),
           command(5, "payment", 1, amount=5), command(1, "payment", 1, amount=50, method="card")]
    rows, written = run(postings.post_payments, [booking(1), booking(2)], log)
    assert len(rows) == 2
    ledger = written("payments")
    assert [(r.id, r.payment_ref, r.amount) for r in ledger] == [
        (1, "PAY-000000001", Decimal("50.00")), (2, "PAY-000000002", Decimal("20.50"))]
    assert [(r.id, r.amount_paid) for r in written("bookings")] == [(1, Decimal("70.50"))]
    assert [(r.seq, r.reject_reason) for r in written("rejects")] == [
        (3, "unknown_booking"), (4, "missing_amount"), (5, "missing_method")]


def test_checkout_leaves_invoice_dirty_room_and_task(run):
    stays = [booking(1, status="checked_in"), booking(2), booking(3, status=None)]
    rows, written = run(postings.checkout_billing, stays, [command(i, "check_out", i) for i in (1, 2, 3)])
    assert sorted((r.booking_id, r.applied) for r in rows) == [(1, True), (2, False), (3, False)]
    assert [(r.id, r.status, r.checked_out_by) for r in written("bookings")] == [(1, "checked_out", 5)]
    assert [(r.room_id, r.status) for r in written("room_events")] == [(3, "dirty")]
    assert [(r.room_id, r.task_type, r.priority) for r in written("housekeeping_tasks")] == [(3, "checkout_clean", "high")]
    assert [(r.booking_id, r.total_amount, r.status) for r in written("invoices")] == [(1, Decimal("220.00"), "partial")]


def test_next_snapshot_keeps_order_of_notes_and_edits(run):
    log = [command(1, "discount", 1, discount_amount=10, reason="early"),
           command(2, "update_booking", 1, internal_notes="new", adults=3),
           command(3, "discount", 1, discount_amount=5, reason="late"), command(4, "check_in", 1, room_id=8),
           command(5, "no_show", 1), command(6, "update_booking", 2, special_requests=None)]
    _, written = run(postings.replay_booking_commands, [booking(1), booking(2, special_requests="quiet"), booking(3)], log)
    first, second, third = written("bookings")
    assert (first.status, first.room_id, first.adults, first.internal_notes) == ("checked_in", 8, 3, "new | Discount: late")
    assert (first.total_amount, first.checked_in_by, second.special_requests) == (Decimal("205.00"), 5, None)
    assert third.status == "confirmed"
    assert [(r.seq, r.applied, r.reject_reason) for r in written("outcomes")][4] == (5, False, "guard")
    assert [(r.room_id, r.status) for r in written("room_events")] == [(8, "occupied")]
