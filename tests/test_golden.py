"""Hand-worked cases for pricing, quotes, capacity, invoices and guards."""

import datetime as dt
from decimal import Decimal

from helpers import bundle, rows

from hostelry.plans import availability, billing, bookings, reports

D = dt.date
TS = dt.datetime(2024, 3, 1, 10, 0, 0)


def _type(i=1, base="200.00", active=True, max_adults=2, sort=0):
    return {"id": i, "name": f"T{i}", "slug": f"t{i}", "base_price": Decimal(base), "is_active": active,
            "max_adults": max_adults, "sort_order": sort}


def _rule(i, pct=None, override=None, start=None, end=None, type_id=1, active=True):
    return {"id": i, "room_type_id": type_id, "name": f"r{i}", "type": "seasonal",
            "price_modifier_pct": None if pct is None else Decimal(pct),
            "price_override": None if override is None else Decimal(override), "start_date": start,
            "end_date": end, "is_active": active}


def test_quote_and_half_cent(spark):
    cost, tax, total = availability.quote(__import__("pyspark.sql.functions", fromlist=["lit"]).lit(
        Decimal("250.00")), __import__("pyspark.sql.functions", fromlist=["lit"]).lit(4))
    r = spark.range(1).select(cost.alias("c"), tax.alias("t"), total.alias("x")).collect()[0]
    assert (r.c, r.t, r.x) == (Decimal("1000.00"), Decimal("100.00"), Decimal("1100.00"))
    from pyspark.sql import functions as F
    cost, tax, _ = availability.quote(F.lit(Decimal("100.55")), F.lit(1))
    assert spark.range(1).select(tax.alias("t")).collect()[0].t == Decimal("10.06")


def _log(seq, op, body, entity_id=None, ts=TS, staff_id=1):
    return {"seq": seq, "ts": ts, "op": op, "entity_id": entity_id, "staff_id": staff_id, "ip_address": "10.0.0.1",
            "body": body}


def _booking(i, room_id, ci, co, status="confirmed", type_id=1, **kw):
    b = {"id": i, "booking_ref": f"BK-{i}", "guest_id": 1, "room_type_id": type_id, "room_id": room_id,
         "check_in_date": ci, "check_out_date": co, "base_price_per_night": Decimal("100.00"),
         "total_room_cost": Decimal("100.00"), "total_amount": Decimal("110.00"), "status": status}
    b.update(kw)
    return b


def _rooms(n, type_id=1):
    return [{"id": i, "room_number": str(100 + i), "room_type_id": type_id, "status": "available", "is_active": True}
            for i in range(1, n + 1)]


def test_back_to_back_and_roomless_bookings(spark):
    t = bundle(spark, room_types=[_type()], rooms=_rooms(1), pricing_rules=[],
               bookings=[_booking(1, 1, D(2024, 3, 1), D(2024, 3, 5)),
                         _booking(2, None, D(2024, 3, 5), D(2024, 3, 7))],
               request_log=[_log(1, "search", '{"check_in": "2024-03-05", "check_out": "2024-03-07"}',
                                 ts=dt.datetime(2024, 3, 1))])
    out = rows(availability.search_availability(t))
    assert out[0]["booked_rooms"] == 0 and out[0]["available_rooms"] == 1 and out[0]["is_available"]


def test_search_counts_rooms_admission_counts_rows(spark):
    t = bundle(spark, room_types=[_type()], rooms=_rooms(2), pricing_rules=[],
               bookings=[_booking(1, 1, D(2024, 3, 1), D(2024, 3, 3)), _booking(2, 1, D(2024, 3, 3), D(2024, 3, 5))],
               request_log=[_log(1, "search", '{"check_in": "2024-03-02", "check_out": "2024-03-04"}',
                                 ts=dt.datetime(2024, 3, 1)),
                            _log(2, "web_booking", '{"room_type_id": 1, "check_in_date": "2024-03-02", '
                                 '"check_out_date": "2024-03-04", "first_name": "A", "last_name": "B"}')])
    s = rows(availability.search_availability(t))
    assert s[0]["available_rooms"] == 1
    a = rows(availability.admit_requests(t))
    assert a[0]["reject_reason"] == "sold_out"


def test_request_validation_reasons(spark):
    t = bundle(spark, request_log=[
        _log(1, "search", '{"check_in": "", "check_out": "2024-03-07"}'),
        _log(2, "search", '{"check_in": "2024-02-30", "check_out": "2024-03-07"}'),
        _log(3, "search", '{"check_in": "2024-03-07", "check_out": "2024-03-07"}'),
        _log(4, "search", '{"check_in": "2024-02-01", "check_out": "2024-02-03"}'),
        _log(5, "web_booking", '{"room_type_id": 1, "check_in_date": "2024-01-01", "check_out_date": "2024-01-02"}'),
        _log(6, "desk_booking", '{"room_type_id": 1, "check_in_date": "2024-01-01", "check_out_date": "2024-01-02",'
             ' "guest_id": 5}'),
        _log(7, "search", '{"check_in": "2024-03'),  # truncated body, made up for the test
    ])
    got = {r["seq"]: r["reject_reason"] for r in availability.validate_stay_requests(t).collect()}
    assert got == {1: "missing_dates", 2: "bad_dates", 3: "bad_range", 4: "past_check_in", 5: "missing_fields",
                   6: None, 7: "bad_body"}


def test_invoice_after_discount(spark):
    b = _booking(1, 1, D(2024, 3, 1), D(2024, 3, 5), status="checked_out", total_room_cost=Decimal("1000.00"),
                 tax_amount=Decimal("100.00"), total_amount=Decimal("1050.00"), amount_paid=Decimal("1050.00"))
    t = bundle(spark, bookings=[b], extra_charges=[{"id": 1, "booking_id": 1, "description": "x",
                                                    "amount": Decimal("15.00"), "quantity": 2}])
    r = billing.build_invoices(t).collect()[0]
    assert (r.subtotal, r.tax_amount, r.discount_amount, r.total, r.status) == (
        Decimal("1030.00"), Decimal("100.00"), Decimal("0.00"), Decimal("1080.00"), "partial")


def test_revenue_by_sign(spark):
    pays = [{"id": 1, "payment_ref": "P1", "booking_id": 1, "guest_id": 1, "amount": Decimal("500"), "method": "card",
             "status": "completed", "created_at": TS},
            {"id": 2, "payment_ref": "P2", "booking_id": 1, "guest_id": 1, "amount": Decimal("200"), "method": "cash",
             "status": "failed", "created_at": TS},
            {"id": 3, "payment_ref": "P3", "booking_id": 1, "guest_id": 1, "amount": Decimal("-50"),
             "method": "refund", "status": "completed", "created_at": TS}]
    t = bundle(spark, payments=pays + pays[:1])
    d = reports.revenue_daily(t, "2024-03-01", "2024-03-01").collect()[0]
    assert (d.revenue, d.refunds, d.transactions) == (Decimal("700.00"), Decimal("50.00"), 3)
    methods = {r.method for r in reports.revenue_by_method(t, "2024-03-01", "2024-03-01").collect()}
    assert methods == {"card", "cash"}


def test_occupancy_counts_inactive_occupied(spark):
    rooms = [{"id": 1, "room_number": "1", "room_type_id": 1, "status": "occupied", "is_active": True},
             {"id": 2, "room_number": "2", "room_type_id": 1, "status": "occupied", "is_active": True},
             {"id": 3, "room_number": "3", "room_type_id": 1, "status": "occupied", "is_active": False}]
    r = reports.occupancy_rate(bundle(spark, rooms=rooms)).collect()[0]
    assert r.occupancy_rate == Decimal("150.0")


def test_empty_summary(spark):
    r = reports.occupancy_summary(bundle(spark, bookings=[]), "2024-01-01", "2024-01-31").collect()[0]
    assert (r.total_bookings, r.total_revenue, r.total_nights, r.avg_stay_length, r.cancellations) == (
        0, Decimal("0.00"), None, None, None)


def test_whole_minutes(spark):
    tasks = [{"id": 1, "room_id": 1, "status": "completed", "assigned_to": 1, "created_at": TS,
              "started_at": dt.datetime(2024, 3, 1, 10, 0, 50), "completed_at": dt.datetime(2024, 3, 1, 10, 2, 10)},
             {"id": 2, "room_id": 1, "status": "inspected", "assigned_to": 1, "created_at": TS,
              "started_at": dt.datetime(2024, 3, 1, 11, 0, 0), "completed_at": dt.datetime(2024, 3, 1, 11, 30, 0)}]
    staff = [{"id": 1, "uuid": "u", "full_name": "S", "email": "s@x.test", "role": "housekeeping"}]
    r = reports.housekeeping_performance(bundle(spark, housekeeping_tasks=tasks, staff=staff),
                                         "2024-03-01", "2024-03-01").collect()[0]
    assert (r.tasks_assigned, r.completed, r.avg_minutes) == (2, 1, Decimal("15.5000"))


def test_booking_guards_in_order(spark):
    t = bundle(spark, bookings=[_booking(1, 1, D(2024, 3, 1), D(2024, 3, 5))], extra_charges=[],
               request_log=[_log(1, "check_out", "{}", 1), _log(2, "check_in", "{}", 1), _log(3, "cancel", "{}", 1),
                            _log(4, "check_out", "{}", 1), _log(4, "check_out", "{}", 1)])
    out = bookings.replay(t)
    applied = {r.seq: r.applied for r in out["outcomes"].collect()}
    assert applied == {1: False, 2: True, 3: False, 4: True}
    final = out["bookings"].collect()[0]
    assert final.status == "checked_out" and final.applied == 2
    assert out["invoices"].count() == 1


def test_status_edit_reopens_machine(spark):
    t = bundle(spark, bookings=[_booking(1, 1, D(2024, 3, 1), D(2024, 3, 5), status="checked_out")],
               extra_charges=[],
               request_log=[_log(1, "cancel", "{}", 1), _log(2, "update_booking", '{"status": "pending"}', 1),
                            _log(3, "no_show", "{}", 1), _log(4, "check_in", "{}", 1), _log(5, "cancel", "{}", 1),
                            _log(6, "update_booking", '{"status": "bogus"}', 1)])
    out = bookings.replay(t)
    applied = {r.seq: r.applied for r in out["outcomes"].collect()}
    assert applied == {1: False, 2: True, 3: True, 4: False, 5: True, 6: False}
    assert out["bookings"].collect()[0].status == "cancelled"
