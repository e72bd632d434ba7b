"""Overlaps, double bookings and room assignment against plain Python. All rows are made up for these tests."""

import datetime as dt
import random

from helpers import bundle
from hostelry.plans import rooming

DAY = dt.date(2024, 7, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def stay(i, start, nights, room=None, room_type=1, status="confirmed"):
    return {"id": i, "booking_ref": f"BK-{i}", "room_id": room, "room_type_id": room_type, "status": status,
            "check_in_date": day(start), "check_out_date": day(start + nights)}


def test_double_bookings_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    rows = [stay(i, rng.randint(0, 60), rng.randint(-2, 8), rng.choice([1, 2, 3, None]),
                 status=rng.choice(["confirmed", "checked_in", "checked_out", None])) for i in range(120)]
    got = {tuple(r) for r in rooming.double_booked_rooms(bundle(spark, bookings=rows)).collect()}
    held = [r for r in rows if r["room_id"] and r["status"] in ("confirmed", "checked_in")]
    expected = set()
    for a in held:
        for b in held:
            lo = max(a["check_in_date"], b["check_in_date"])
            nights = (min(a["check_out_date"], b["check_out_date"]) - lo).days
            real = all(r["check_out_date"] > r["check_in_date"] for r in (a, b))
            if a["id"] < b["id"] and a["room_id"] == b["room_id"] and real and nights > 0:
                expected.add((a["room_id"], a["id"], b["id"], lo, nights))
    assert got == expected and got


def test_rooms_are_assigned_once_and_to_all_who_fit(spark):
    rng = random.Random(3)
    rooms = [{"id": i, "room_number": str(i), "room_type_id": 1 + i % 2, "is_active": i != 9,
              "status": "out_of_order" if i == 8 else None if i == 7 else "clean"} for i in range(1, 13)]
    rows = [stay(i, rng.randint(-5, 30), rng.randint(1, 9), rng.randint(1, 12), 3) for i in range(25)]
    rows += [stay(i, rng.randint(0, 30), rng.choice([1, 1, 2, 3, 5, 12]), None, rng.choice([1, 2, 5])) for i in range(100, 260)]
    rows += [stay(300, 4, 0), stay(301, -3, 2), stay(302, 3, 2, status="pending")]
    t = bundle(spark, bookings=rows, rooms=rooms)
    got = {r.booking_id: r.room_id for r in rooming.assign_rooms(t).collect()}
    assert got.keys() == set(range(100, 260))
    usable = {r["id"]: r["room_type_id"] for r in rooms if r["is_active"] and r["status"] == "clean"}
    taken = {room: [(r["check_in_date"], r["check_out_date"]) for r in rows if r["room_id"] == room] for room in usable}
    booking = {r["id"]: r for r in rows}

    def free(room, b):
        return all(b["check_out_date"] <= start or b["check_in_date"] >= end for start, end in taken[room])

    for i, room in got.items():
        if room is not None:
            assert usable[room] == booking[i]["room_type_id"] and free(room, booking[i])
            taken[room].append((booking[i]["check_in_date"], booking[i]["check_out_date"]))
    for i, room in got.items():
        if room is None:
            assert not any(usable[r] == booking[i]["room_type_id"] and free(r, booking[i]) for r in usable)
    assert got == {r.booking_id: r.room_id for r in rooming.assign_rooms(t).collect()}
    assert rooming.assign_rooms(bundle(spark, bookings=rows[:25], rooms=rooms)).collect() == []


def test_overbooked_nights(spark):
    rooms = [{"id": 1, "room_number": "1", "room_type_id": 1, "is_active": True, "status": "clean"}]
    rows = [stay(1, 0, 2, 1), stay(2, 1, 2, 5), stay(3, 1, -1, 1), stay(4, 0, 1, 9, 2)]
    t = bundle(spark, bookings=rows, rooms=rooms, room_types=[{"id": 1, "name": "A"}, {"id": 2, "name": "B"}])
    assert sorted(map(tuple, rooming.overbooking_exposure(t).collect())) == [(1, day(1), 2, 1, 2.0), (2, day(0), 1, 0, None)]
