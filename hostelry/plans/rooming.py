"""Which booking gets which room: double bookings, overbooked nights, and rooms for bookings without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostelry.operators.interval import free_gaps, shared_nights
from hostelry.plans.availability import HOLDING, sellable_capacity
from hostelry.session import materialize
from hostelry.sources.snapshot import Tables


def _holding(t: Tables) -> DataFrame:
    """Bookings that hold a room, for the nights from ``s_start`` up to ``s_end``."""
    return t.bookings.filter(F.col("status").isin(HOLDING) & F.col("room_id").isNotNull()).select(
        "id", "room_id", "room_type_id", F.col("check_in_date").alias("s_start"), F.col("check_out_date").alias("s_end"))


def double_booked_rooms(t: Tables) -> DataFrame:
    """Every two bookings that hold one room on the same night."""
    return shared_nights(_holding(t)).select(
        "room_id", F.col("first_id").alias("first_booking_id"), F.col("second_id").alias("second_booking_id"),
        "first_night", F.col("nights").cast("int").alias("nights"))


def overbooking_exposure(t: Tables) -> DataFrame:
    """Types and nights with more bookings holding a room than the type has sellable rooms."""
    nights = _holding(t).filter("s_start < s_end").select(
        "room_type_id", F.explode(F.sequence("s_start", F.date_sub("s_end", 1))).alias("night"))
    held = nights.groupBy("room_type_id", "night").agg(F.count(F.lit(1)).alias("holding_bookings"))
    over = held.join(sellable_capacity(t), "room_type_id").filter(F.col("holding_bookings") > F.col("capacity"))
    return over.select("room_type_id", "night", "holding_bookings", "capacity",
                       F.when(F.col("capacity") > 0, F.col("holding_bookings") / F.col("capacity")).alias("exposure"))


def assign_rooms(t: Tables, from_day: str = "2024-07-01") -> DataFrame:
    """(booking_id, room_id) for every confirmed booking without a room that arrives on or after ``from_day``.

    Works in rounds.  In each, every open booking asks for one gap that holds
    its whole stay; bookings of one arrival day spread over the gaps that fit.
    Each room then takes, of those that ask for it, the ones that leave
    earliest and don't meet.  A booking that no gap fits any more stays without
    a room, since gaps only shrink.  Each round settles at least one booking, and
    none gathers more than one room's calendar in one place.
    """
    first = F.lit(from_day).cast("date")
    rooms = t.rooms.filter("is_active AND status IS NOT NULL AND status <> 'out_of_order'").select(
        F.col("id").alias("room_id"), "room_type_id")
    asking = t.bookings.filter((F.col("status") == "confirmed") & F.col("room_id").isNull()
                               & (F.col("check_in_date") >= first) & (F.col("check_out_date") > F.col("check_in_date")))
    everyone = materialize(asking.select(F.col("id").alias("booking_id"), "room_type_id",
                                         F.col("check_in_date").alias("s_start"), F.col("check_out_date").alias("s_end")),
                           "bookings-without-room")
    last = everyone.agg(F.max("s_end")).first()[0]
    taken = [_holding(t).filter("s_start < s_end").select("room_id", "s_start", "s_end")]
    given: list[DataFrame] = []
    waiting = everyone
    while last and not waiting.isEmpty():
        gaps = free_gaps(_all(taken), rooms, from_day, last)
        asked = materialize(_requests(waiting, gaps), "room-requests")
        accepted = materialize(_accepted(asked), "given-rooms")
        given.append(accepted)
        taken.append(accepted.select("room_id", "s_start", "s_end"))
        waiting = materialize(asked.join(accepted, "booking_id", "left_anti").select(*everyone.columns), "waiting-bookings")
    found = _all(given).select("booking_id", "room_id") if given else everyone.select("booking_id").limit(0).withColumn(
        "room_id", F.lit(None).cast("bigint"))
    return everyone.select("booking_id").join(found, "booking_id", "left")


def _all(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _requests(waiting: DataFrame, gaps: DataFrame) -> DataFrame:
    """Each waiting booking with the room it asks for; bookings that no gap fits are left out.

    Gaps that hold an arrival's night are ranked by their end, latest first.
    Those that hold the whole stay are then the first ``fitting`` ones.
    """
    days = waiting.select("room_type_id", F.col("s_start").alias("day")).distinct()
    open_gaps = gaps.select("room_type_id", "room_id", "gap_end",
                            F.explode(F.sequence("gap_start", F.date_sub("gap_end", 1))).alias("day"))
    by_day = Window.partitionBy("room_type_id", "day")
    ranked = open_gaps.join(days, ["room_type_id", "day"], "left_semi").withColumn(
        "rank", F.row_number().over(by_day.orderBy(F.desc("gap_end"), "room_id")))
    ends = ranked.groupBy("room_type_id", "day", "gap_end").agg(F.max("rank").alias("fitting"))
    fits = (waiting.withColumnRenamed("s_start", "day").select("room_type_id", "day", "s_end").distinct()
            .join(ends, ["room_type_id", "day"]).filter("gap_end >= s_end")
            .groupBy("room_type_id", "day", "s_end").agg(F.max("fitting").alias("fitting")))
    place = F.row_number().over(by_day.orderBy(F.desc("s_end"), "booking_id"))
    return (waiting.withColumn("day", F.col("s_start")).withColumn("_place", place)
            .join(fits, ["room_type_id", "day", "s_end"])
            .withColumn("rank", (F.col("_place") - 1) % F.col("fitting") + 1)
            .join(ranked.select("room_type_id", "day", "rank", "room_id"), ["room_type_id", "day", "rank"])
            .select("booking_id", "room_type_id", "s_start", "s_end", "room_id"))


def _accepted(asked: DataFrame) -> DataFrame:
    """Of the bookings that ask for a room, those that leave earliest and don't meet."""
    best = asked.groupBy("room_id", "s_start").agg(F.min(F.struct("s_end", "booking_id")).alias("_b"))
    stays = best.groupBy("room_id").agg(F.sort_array(F.collect_list(F.struct("_b.s_end", "s_start", "_b.booking_id"))).alias("_s"))
    none = F.slice("_s", 1, 0)
    free_from = lambda kept: F.try_element_at(kept, F.lit(-1))["s_end"]
    chosen = F.aggregate("_s", none, lambda kept, stay: F.when(
        free_from(kept) > stay["s_start"], kept).otherwise(F.concat(kept, F.array(stay))))
    return stays.select("room_id", F.inline(chosen)).select("booking_id", "room_id", "s_start", "s_end")


def lost_item_owners(t: Tables) -> DataFrame:
    """The last guest who stayed in the room of each found item that nobody is linked to.

    Items and stays of a room are put in order of their dates, stays first, and
    each item takes the stay before it.
    """
    items = t.lost_found.filter(F.col("room_id").isNotNull() & F.col("linked_guest_id").isNull() & F.coalesce(
        "status", F.lit("logged")).isin("logged", "stored", "unclaimed")).select(
        "room_id", F.col("date_found").alias("day"), F.col("id").alias("item_id"), F.lit(None).cast("bigint").alias("stay_id"),
        F.lit(None).cast("bigint").alias("guest_id"), F.lit(None).cast("date").alias("left_on"))
    stays = t.bookings.filter(F.col("status").isin("checked_in", "checked_out") & F.col("room_id").isNotNull()).select(
        "room_id", F.col("check_in_date").alias("day"), F.lit(None).cast("bigint").alias("item_id"),
        F.col("id").alias("stay_id"), "guest_id", F.col("check_out_date").alias("left_on"))
    before = Window.partitionBy("room_id").orderBy("day", F.asc_nulls_last("stay_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stay = F.last(F.when(F.col("stay_id").isNotNull(), F.struct("stay_id", "guest_id", "left_on")), ignorenulls=True)
    found = items.unionByName(stays).withColumn("_stay", stay.over(before)).filter("item_id IS NOT NULL")
    return found.select("item_id", F.col("_stay.stay_id").alias("booking_id"), F.col("_stay.guest_id").alias("guest_id"),
                        F.datediff("day", "_stay.left_on").alias("days_since_checkout"))


# Reference SQL (DuckDB, over views named after the tables) ----------------------------

DOUBLE_BOOKED_ROOMS_SQL = """
SELECT a.room_id, a.id AS first_booking_id, b.id AS second_booking_id,
       greatest(a.check_in_date, b.check_in_date) AS first_night,
       (least(a.check_out_date, b.check_out_date) - greatest(a.check_in_date, b.check_in_date))::INT AS nights
FROM bookings a JOIN bookings b ON a.room_id = b.room_id AND a.id < b.id
 AND a.check_in_date < b.check_out_date AND b.check_in_date < a.check_out_date
WHERE a.status IN ('confirmed', 'checked_in') AND b.status IN ('confirmed', 'checked_in')
  AND a.check_in_date < a.check_out_date AND b.check_in_date < b.check_out_date
"""

OVERBOOKING_EXPOSURE_SQL = """
WITH capacity AS (SELECT t.id, COUNT(r.id) AS capacity FROM room_types t
                  LEFT JOIN rooms r ON r.room_type_id = t.id AND r.is_active AND r.status <> 'out_of_order' GROUP BY t.id),
nights AS (SELECT room_type_id, unnest(generate_series(check_in_date, check_out_date - 1, INTERVAL 1 DAY))::DATE AS night
         FROM bookings WHERE status IN ('confirmed', 'checked_in') AND room_id IS NOT NULL AND check_in_date < check_out_date),
held AS (SELECT room_type_id, night, COUNT(*) AS holding_bookings FROM nights GROUP BY ALL)
SELECT room_type_id, night, holding_bookings, capacity, holding_bookings / nullif(capacity, 0)::DOUBLE AS exposure
FROM held JOIN capacity c ON c.id = room_type_id WHERE holding_bookings > capacity
"""

LOST_ITEM_OWNERS_SQL = """
SELECT l.id AS item_id, s.id AS booking_id, s.guest_id, (l.date_found - s.check_out_date)::INT AS days_since_checkout
FROM lost_found l LEFT JOIN LATERAL (
  SELECT * FROM bookings b WHERE b.room_id = l.room_id AND b.status IN ('checked_in', 'checked_out')
    AND b.check_in_date <= l.date_found ORDER BY b.check_in_date DESC, b.id DESC LIMIT 1) s ON TRUE
WHERE l.room_id IS NOT NULL AND l.linked_guest_id IS NULL AND coalesce(l.status, 'logged') IN ('logged', 'stored', 'unclaimed')
"""
