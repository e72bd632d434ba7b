"""Cleaning plan and refused demand against plain Python."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from hostelry import jobs

FIRST = dt.date(2024, 7, 1)


def test_refused_demand_adds_up(spark, sf01):
    asked = {r.seq: r for r in jobs.validate_stay_requests(spark, sf01).collect()}
    prices = {(r.room_type_id, r.arrival): r.price_per_night for r in jobs.price_calendar(spark, sf01, "2024-06-01", "2026-12-31").collect()}
    want = defaultdict(lambda: [0, 0, 0, 0, 0, Decimal(0)])
    for r in jobs.search_availability(spark, sf01).collect():
        row = want[r.room_type_id, asked[r.seq].check_in]
        row[0] += 1
        row[1] += not r.is_available
    for r in jobs.admit_requests(spark, sf01).filter("reject_reason IS NULL OR reject_reason = 'sold_out'").collect():
        key = r.room_type_id, asked[r.seq].check_in
        want[key][2] += 1
        if not r.admitted:
            want[key][3] += 1
            want[key][4] += asked[r.seq].nights
            want[key][5] += asked[r.seq].nights * prices[key]
    got = {(r.room_type_id, r.arrival): list(r)[2:] for r in jobs.turned_away_demand(spark, sf01).collect()}
    assert got == dict(want) and any(row[3] for row in got.values())
