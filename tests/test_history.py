"""Booking versions, by hand and against the replay. The commands are made up for the first test."""

from decimal import Decimal

from helpers import bundle
from test_postings import booking, command

from hostelry.plans import history
from hostelry.plans.bookings import replay_booking_commands
from hostelry.sources.snapshot import Tables


def test_versions_begin_where_a_column_changes(spark):
    stays = [booking(1, guest_id=7), booking(2, guest_id=7), booking(3, guest_id=8, status="checked_out")]
    log = [command(1, "set_vip", 1), command(2, "set_vip", 1), command(3, "payment", 1, amount=20, method="cash"),
           command(4, "update_booking", 1, room_id=None, check_out_date="2024-07-05"), command(5, "check_in", 1, room_id=9),
           command(6, "cancel", 1), command(7, "guest_cancel", None, booking_ref="bk-20240601-00002", email="g@x.org"),
           command(8, "guest_cancel", None, booking_ref="BK-20240601-00001", email="g@x.org"), command(5, "check_in", 1, room_id=9),
           command(9, "guest_cancel", None, booking_ref="BK-20240601-00003", email="g@x.org")]
    t = bundle(spark, bookings=stays, request_log=log, extra_charges=[],
               guests=[{"id": 7, "email": "g@x.org"}, {"id": 8, "email": "other@x.org"}])
    got = sorted((r.booking_id, r.version, r.from_seq, r.to_seq, r.status, r.room_id, r.is_vip, r.amount_paid)
                 for r in history.booking_versions(t).collect())
    paid = Decimal("20.00")
    assert got == [
        (1, 0, None, 1, "confirmed", 3, False, 0), (1, 1, 1, 3, "confirmed", 3, True, 0), (1, 2, 3, 4, "confirmed", 3, True, paid),
        (1, 3, 4, 5, "confirmed", None, True, paid), (1, 4, 5, None, "checked_in", 9, True, paid),
        (2, 0, None, 7, "confirmed", 3, False, 0), (2, 1, 7, None, "cancelled", 3, False, 0),
        (3, 0, None, None, "checked_out", 3, False, 0)]


def test_last_version_is_what_the_replay_leaves(spark, sf01):
    t = Tables(spark, sf01)
    t = t.override(request_log=t.request_log.filter("op <> 'guest_cancel'"))
    columns = ["booking_id", "status", "room_type_id", "room_id", "is_vip", "total_amount", "amount_paid"]
    versions = history.booking_versions(t)
    last = {r.booking_id: tuple(r) for r in versions.filter("to_seq IS NULL").select(*columns).collect()}
    assert len(last) == t.bookings.count()
    changed = replay_booking_commands(t).select(*columns).collect()
    assert changed and all(last[r.booking_id] == tuple(r) for r in changed)
