"""The next snapshot of all tables. All rows, signatures and bodies are made up for these tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from helpers import bundle
from test_postings import TS, booking, command

from hostelry.plans import postings, rollover
from hostelry.sources.request_log import commands, parsed
from hostelry.sources.schemas import EXPORTED, struct_type

GUEST = {"first_name": "Ada", "last_name": "Berg", "uuid": "u"}
LOG = [
    command(1, "check_in", 1, room_id=3, notes="late", signature_data="~~"), command(2, "check_out", 1),
    command(3, "payment", 1, amount=20, method="cash"), command(4, "refund", 1, amount=5),
    command(5, "extra_charge", 1, description="tea", amount=3, quantity=2),
    command(6, "guest_cancel", None, booking_ref="bk-20240601-00002", email="a@b.example"),
    command(7, "guest_cancel", None, booking_ref="BK-20240601-00003", email="a@b.example"),
    command(8, "no_show", 3),
    command(9, "guest_update", 7, phone="1"),
    command(10, "web_booking", None, room_type_id=1, check_in_date="2024-07-05", check_out_date="2024-07-06",
            first_name="Eva", last_name="Berg", email="A@B.example"),
    command(11, "web_booking", None, room_type_id=1, check_in_date="2024-07-05", check_out_date="2024-07-06",
            first_name="New", last_name="Guest", email="n@b.example", special_requests="quiet"),
    command(12, "desk_booking", None, room_type_id=1, check_in_date="2024-07-05", check_out_date="2024-07-07",
            first_name="Walk", last_name="In", room_id=4),
    command(13, "guest_create", None, first_name="Only", last_name="Guest"), command(14, "guest_create", None, first_name="x"),
    command(15, "task_create", None, room_id=3), command(16, "task_status", 1, status="completed"),
    command(17, "ticket_create", None, title="Tap", category="plumbing"), command(18, "ticket_create", None, title=" "),
    command(19, "ticket_create", None, title="Tap", room_id=99), command(20, "ticket_accept", 1),
    command(21, "item_log", None, item_name="Hat", date_found="2024-07-01"), command(22, "item_log", None, item_name="Hat"),
    command(23, "item_claim", 1, method="returned", signature_data="~new~"), command(24, "rule_delete", 1),
    command(25, "login", None, email=" Desk@b.example "), command(26, "room_status", 4, status="maintenance"),
    command(3, "payment", 1, amount=20, method="cash"),
    command(27, "check_in", 1) | {"body": '{"room_id": 3'},
]


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    """(rows per table name, reader of written tables) after applying LOG."""
    folder = tmp_path_factory.mktemp("next")
    t = bundle(
        spark, request_log=LOG, payments=[{"id": 1, "payment_ref": "PAY-1", "booking_id": 1, "guest_id": 7, "method": "cash",
                                           "amount": Decimal("1.00")}] * 2,
        bookings=[booking(1, internal_notes="old"), booking(2), booking(3), booking(4, status="checked_out",
                                                                                    checked_out_at=TS)],
        guests=[GUEST | {"id": 7, "email": "a@b.example", "phone": "0"}], extra_charges=[],
        room_types=[{"id": 1, "name": "Twin", "slug": "twin", "base_price": Decimal("90.00"), "is_active": True, "max_adults": 2}],
        rooms=[{"id": i, "room_number": str(i), "room_type_id": 1, "is_active": True, "status": "clean"} for i in range(3, 8)],
        pricing_rules=[{"id": 1, "name": "Gone", "type": "seasonal"}, {"id": 2, "name": "Stays", "type": "seasonal"}],
        staff=[{"id": 5, "uuid": "s", "full_name": "Desk", "email": "desk@b.example", "role": "manager", "is_active": True}],
        housekeeping_tasks=[{"id": 1, "room_id": 5, "status": "pending"}],
        maintenance_requests=[{"id": 1, "title": "Lamp", "status": "open"}],
        lost_found=[{"id": 1, "item_ref": "LF-1", "item_name": "Key", "date_found": dt.date(2024, 6, 1), "status": "stored",
                     "signature_data": "~old~"}])
    counts = rollover.next_snapshot(t, postings.Output(str(folder))).collect()

    def read(name):
        declared = struct_type(name) if name != "rejects" else None
        reader = spark.read.schema(declared) if declared else spark.read
        return reader.parquet(f"{folder}/{name}.parquet").orderBy("seq" if name == "rejects" else "id").collect()

    return {r.table_name: tuple(r)[1:] for r in counts}, read


def test_rows_before_added_removed_and_after(snapshot):
    counts, read = snapshot
    assert counts == {
        "room_types": (1, 0, 0, 1), "pricing_rules": (2, 0, 1, 1), "staff": (1, 0, 0, 1), "rooms": (5, 0, 0, 5),
        "guests": (1, 3, 0, 4), "bookings": (4, 3, 0, 7), "payments": (1, 2, 0, 3), "extra_charges": (0, 1, 0, 1),
        "housekeeping_tasks": (1, 2, 0, 3), "maintenance_requests": (1, 1, 0, 2), "lost_found": (1, 1, 0, 2)}
    for name in EXPORTED:
        rows = read(name)
        assert len({r.id for r in rows}) == len(rows) == counts[name][3]
    for name, column in (("guests", "uuid"), ("bookings", "booking_ref"), ("payments", "payment_ref"), ("lost_found", "item_ref")):
        assert len({r[column] for r in read(name)}) == counts[name][3]


def test_final_values(snapshot):
    _, read = snapshot
    first, second, third, _, web, new, desk = read("bookings")
    assert (first.status, first.room_id, first.internal_notes, first.amount_paid) == ("checked_out", 3, "late", Decimal("15.00"))
    assert (second.status, third.status) == ("cancelled", "no_show")  # the staff's later word wins
    assert second.cancelled_at == TS + dt.timedelta(minutes=6)
    guests = {r.id: r for r in read("guests")}
    assert (guests[7].first_name, guests[7].phone) == ("Eva", None)  # the web form came last and left the phone out
    assert (web.guest_id, guests[new.guest_id].first_name, guests[desk.guest_id].first_name) == (7, "New", "Walk")
    assert (new.special_requests, desk.room_id, desk.source) == ("quiet", 4, "walk_in")
    assert {r.id: r.status for r in read("rooms")} == {3: "dirty", 4: "maintenance", 5: "clean", 6: "clean", 7: "clean"}
    assert read("lost_found")[0].signature_data == "~new~" and read("staff")[0].last_login is not None
    assert read("maintenance_requests")[0].assigned_to == 5


def test_invoices_audit_rows_and_rejects(spark, snapshot, tmp_path):
    _, read = snapshot
    assert [(r.booking_id, r.total_amount) for r in read("invoices")] == [(1, Decimal("220.00"))]
    built = postings.Output(str(tmp_path))
    postings.build_invoices(bundle(spark, bookings=[booking(i, status="checked_out", checked_out_at=TS) for i in range(1, 8)],
                                   extra_charges=[]), built)
    earlier = spark.read.schema(struct_type("invoices")).parquet(f"{tmp_path}/invoices.parquet").collect()
    assert not {r.invoice_number for r in earlier} & {r.invoice_number for r in read("invoices")}
    audit = {r.id: r for r in read("audit_logs")}
    assert (audit[3].action, json.loads(audit[3].details)) == ("RECORD_PAYMENT", {"amount": 20, "method": "cash"})
    assert [(r.seq, r.op, r.reject_reason) for r in read("rejects")] == [
        (14, "guest_create", "missing_name"), (18, "ticket_create", "missing_fields"), (19, "ticket_create", "unknown_room"),
        (22, "item_log", "missing_fields"), (27, "check_in", "bad_body")]


def test_log_is_parsed_once_for_many_kinds_of_commands(spark):
    rows = [(1, "cancel", '{"a": 1}'), (1, "cancel", '{"a": 1}'), (2, "cancel", "no JSON"), (3, "payment", '{"amount": null}')]
    log = spark.createDataFrame(rows, "seq long, op string, body string")
    once = parsed(log)
    for ops in ("cancel", ["payment", "cancel"], None):
        assert sorted(map(str, commands(once, ops).collect())) == sorted(map(str, commands(log, ops).collect()))
    plan = commands(once, "cancel")._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in plan and "Exchange" not in plan
