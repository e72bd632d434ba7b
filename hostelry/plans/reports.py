"""Management reports: occupancy, revenue, movements, work and receivables.

Each report is a handful of conditional aggregates over one scan of each
table, so the dashboard reads every table once and takes all its figures from
one snapshot.  Date ranges are inclusive and are written as half-open
timestamp ranges so they reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.operators.ranking import listed
from hostelry.sources.snapshot import Tables

ARRIVING = ["confirmed", "pending"]
OPEN_TICKETS = ["open", "assigned", "in_progress"]
OPEN_TASKS = ["pending", "in_progress"]
OWING = ["confirmed", "checked_in"]


def _d(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def on_days(col: str, start, end) -> Column:
    """``col`` (a UTC timestamp) falls on a day from ``start`` to ``end`` inclusive."""
    lo = dt.datetime.combine(_d(start), dt.time())
    hi = dt.datetime.combine(_d(end) + dt.timedelta(days=1), dt.time())
    return (F.col(col) >= F.lit(lo).cast("timestamp")) & (F.col(col) < F.lit(hi).cast("timestamp"))


def between_dates(col: str, start, end) -> Column:
    return (F.col(col) >= F.lit(_d(start))) & (F.col(col) <= F.lit(_d(end)))


def _money0(c: Column, typ: str = "decimal(20,2)") -> Column:
    return F.coalesce(c, F.lit(0)).cast(typ)


# Occupancy and rooms -------------------------------------------------------

def _room_figures(t: Tables) -> list[Column]:
    occupied = F.count_if(F.col("status") == "occupied")
    sellable = F.count_if((F.col("is_active") == F.lit(True)) & (F.col("status") != "out_of_order"))
    return [occupied.alias("occupied_rooms"), sellable.alias("sellable_rooms")]


def occupancy_rate(t: Tables) -> DataFrame:
    agg = t.rooms.agg(*_room_figures(t))
    rate = F.when(F.col("sellable_rooms") == 0, F.lit(0)).otherwise(
        F.round(F.col("occupied_rooms").cast("decimal(20,0)") * 100 / F.col("sellable_rooms"), 1))
    return agg.select("occupied_rooms", "sellable_rooms", rate.cast("decimal(7,1)").alias("occupancy_rate"))


def room_status_counts(t: Tables) -> DataFrame:
    return (t.rooms.filter(F.col("is_active") == F.lit(True)).groupBy("status")
            .agg(F.count(F.lit(1)).alias("room_count")))


def lost_found_status_counts(t: Tables) -> DataFrame:
    return t.lost_found.groupBy("status").agg(F.count(F.lit(1)).alias("item_count"))


def open_work_counts(t: Tables) -> DataFrame:
    tickets = t.maintenance_requests.agg(F.count_if(F.col("status").isin(OPEN_TICKETS)).alias("open_tickets"))
    tasks = t.housekeeping_tasks.agg(F.count_if(F.col("status").isin(OPEN_TASKS)).alias("open_tasks"))
    return tickets.crossJoin(tasks)


# Revenue -----------------------------------------------------------------

def revenue_kpis(t: Tables, as_of) -> DataFrame:
    day = _d(as_of)
    month_start = day.replace(day=1)
    next_month = (month_start + dt.timedelta(days=32)).replace(day=1)
    pay = _payments_in(t, month_start, next_month - dt.timedelta(days=1)).filter(F.col("amount") > 0)
    return pay.agg(
        _money0(F.sum(F.when(on_days("created_at", day, day), F.col("amount")))).alias("day_revenue"),
        _money0(F.sum("amount")).alias("month_revenue"))


def _payments_in(t: Tables, start, end) -> DataFrame:
    """Payments of a range of days, each once; copies share every column, so the days are picked first."""
    return t.payments.filter(on_days("created_at", start, end)).dropDuplicates(["id"])


def revenue_daily(t: Tables, start, end) -> DataFrame:
    pay = _payments_in(t, start, end)
    return pay.groupBy(F.to_date("created_at").alias("day")).agg(
        _money0(F.sum(F.when(F.col("amount") > 0, F.col("amount")))).alias("revenue"),
        _money0(F.sum(F.when(F.col("amount") < 0, -F.col("amount")))).alias("refunds"),
        F.count(F.lit(1)).alias("transactions"))


def revenue_by_method(t: Tables, start, end) -> DataFrame:
    pay = _payments_in(t, start, end).filter(F.col("amount") > 0)
    return pay.groupBy("method").agg(F.sum("amount").cast("decimal(20,2)").alias("total"),
                                     F.count(F.lit(1)).alias("payment_count"))


def revenue_totals(t: Tables, start, end) -> DataFrame:
    pay = _payments_in(t, start, end)
    return pay.agg(
        _money0(F.sum(F.when(F.col("amount") > 0, F.col("amount")))).alias("total_revenue"),
        _money0(F.sum(F.when(F.col("amount") < 0, -F.col("amount")))).alias("total_refunds"))


# Bookings ----------------------------------------------------------------

def movement_counts(t: Tables, as_of) -> DataFrame:
    day = F.lit(_d(as_of))
    b = t.bookings.filter((F.col("check_in_date") == day) | (F.col("check_out_date") == day))
    return b.agg(
        F.count_if((F.col("check_in_date") == day) & F.col("status").isin(ARRIVING)).alias("arrivals"),
        F.count_if((F.col("check_out_date") == day) & (F.col("status") == "checked_in")).alias("departures"))


def _owed() -> Column:
    return F.col("total_amount") - F.coalesce(F.col("amount_paid"), F.lit(0))


def receivables(t: Tables) -> DataFrame:
    b = t.bookings.filter(F.col("status").isin(OWING) & (_owed() > 0))
    return b.agg(F.count(F.lit(1)).alias("receivable_count"),
                 _money0(F.sum(_owed()), "decimal(21,2)").alias("receivable_total"))


def _counted_stays(t: Tables, start, end) -> DataFrame:
    return t.bookings.filter(between_dates("check_in_date", start, end)
                             & ~F.col("status").isin("cancelled", "no_show") & F.col("status").isNotNull())


def _stay_measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("bookings"),
            F.sum(F.datediff("check_out_date", "check_in_date")).cast("bigint").alias("total_nights"),
            F.sum("total_amount").cast("decimal(20,2)").alias("revenue")]


def occupancy_daily(t: Tables, start, end) -> DataFrame:
    return _counted_stays(t, start, end).groupBy(F.col("check_in_date").alias("day")).agg(*_stay_measures())


def occupancy_by_room_type(t: Tables, start, end) -> DataFrame:
    per_type = _counted_stays(t, start, end).groupBy("room_type_id").agg(*_stay_measures())
    types = t.room_types.select(F.col("id").alias("room_type_id"), F.col("name").alias("room_type_name"))
    j = per_type.join(types, "room_type_id")
    return listed(j, [F.col("revenue").desc_nulls_last(), F.col("room_type_id")],
                  "room_type_id", "room_type_name", "bookings", "total_nights", "revenue")


def occupancy_summary(t: Tables, start, end) -> DataFrame:
    b = t.bookings.filter(between_dates("check_in_date", start, end))
    nights = F.datediff("check_out_date", "check_in_date")
    return b.agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.sum(nights).cast("bigint").alias("total_nights"),
        _money0(F.sum("total_amount")).alias("total_revenue"),
        F.avg(nights.cast("decimal(10,0)")).cast("decimal(14,4)").alias("avg_stay_length"),
        F.sum(F.when(F.col("status") == "cancelled", 1).otherwise(0)).cast("bigint").alias("cancellations"),
        F.sum(F.when(F.col("status") == "no_show", 1).otherwise(0)).cast("bigint").alias("no_shows"))


# Registers ---------------------------------------------------------------

def payment_register(t: Tables, start, end, method=None, type_=None) -> DataFrame:
    """Payments in range with booking reference, guest and processing staff member."""
    pay = _payments_in(t, start, end)
    if method is not None:
        pay = pay.filter(F.col("method") == method)
    if type_ is not None:
        pay = pay.filter(F.col("type") == type_)
    bookings = t.bookings.select(F.col("id").alias("booking_id"), "booking_ref", F.col("guest_id").alias("_bg"))
    guests = t.guests.select(F.col("id").alias("_bg"), "first_name", "last_name")
    staff = t.staff.select(F.col("id").alias("processed_by"), F.col("full_name").alias("processed_by_name"))
    j = (pay.join(bookings, "booking_id").join(guests, "_bg")
         .join(staff, "processed_by", "left"))
    return listed(j, [F.col("created_at").desc_nulls_last(), F.col("id")],
                  "id", "payment_ref", "booking_ref", "first_name", "last_name", "amount", "method", "type", "status",
                  "processed_by_name", "created_at")


def payments_report(t: Tables, start, end) -> DataFrame:
    reg = payment_register(t, start, end)
    n = reg.agg(F.count(F.lit(1)).alias("row_count"))
    return reg.crossJoin(n).select(
        "position", "id", "payment_ref", "booking_ref", "first_name", "last_name", "amount", "method",
        "status", "processed_by_name", "created_at", "row_count")


def lost_item_details(t: Tables) -> DataFrame:
    """Lost items with their room, linked guest and finder; no item is dropped."""
    rooms = t.rooms.select(F.col("id").alias("room_id"), "room_number")
    guests = t.guests.select(F.col("id").alias("linked_guest_id"), F.col("first_name").alias("guest_first_name"),
                             F.col("last_name").alias("guest_last_name"), F.col("phone").alias("guest_phone"))
    staff = t.staff.select(F.col("id").alias("found_by"), F.col("full_name").alias("found_by_name"))
    return (t.lost_found.join(rooms, "room_id", "left").join(guests, "linked_guest_id", "left")
            .join(staff, "found_by", "left"))


def lost_found_report(t: Tables) -> DataFrame:
    items = lost_item_details(t)
    counts = lost_found_status_counts(t).withColumnRenamed("item_count", "status_count")
    j = items.join(counts, items["status"].eqNullSafe(counts["status"]), "left").drop(counts["status"])
    return listed(j, [F.col("date_found").desc_nulls_last(), F.col("id")],
                  "id", "item_ref", "item_name", "status", "room_number", "guest_first_name",
                  "guest_last_name", "found_by_name", "date_found", "status_count")


def housekeeping_performance(t: Tables, start, end) -> DataFrame:
    tasks = t.housekeeping_tasks.filter(on_days("created_at", start, end))
    staff = t.staff.select(F.col("id").alias("assigned_to"), "full_name")
    minutes = F.expr("timestampdiff(MINUTE, started_at, completed_at)")
    return tasks.join(staff, "assigned_to").groupBy("assigned_to", "full_name").agg(
        F.count(F.lit(1)).alias("tasks_assigned"),
        F.count_if(F.col("status") == "completed").alias("completed"),
        F.avg(minutes.cast("decimal(10,0)")).cast("decimal(14,4)").alias("avg_minutes"),
    ).select(F.col("assigned_to").alias("staff_id"), "full_name", "tasks_assigned", "completed", "avg_minutes")


# Dashboard ---------------------------------------------------------------

def dashboard(t: Tables, as_of) -> DataFrame:
    """All headline figures in one row, each table scanned once."""
    rate = occupancy_rate(t)
    kpis = revenue_kpis(t, as_of)
    moves = movement_counts(t, as_of)

    def as_map(df: DataFrame, value: str, alias: str) -> DataFrame:
        entries = F.collect_list(F.when(F.col("status").isNotNull(), F.struct("status", value)))
        return df.agg(F.map_from_entries(entries).alias(alias))

    rooms_map = as_map(room_status_counts(t), "room_count", "rooms_by_status")
    items_map = as_map(lost_found_status_counts(t), "item_count", "items_by_status")
    work = open_work_counts(t)
    owed = receivables(t)
    return (rate.crossJoin(kpis).crossJoin(moves).crossJoin(rooms_map).crossJoin(items_map)
            .crossJoin(work).crossJoin(owed))


# Reference SQL (DuckDB, over views named after the tables, session zone UTC) --------

REVENUE_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments
           WHERE CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-06-30')
SELECT CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN -amount END), 0) AS DECIMAL(20,2)) AS total_refunds
FROM p
"""

REVENUE_DAILY_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments
           WHERE CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-06-30')
SELECT CAST(created_at AS DATE) AS day,
       CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN -amount END), 0) AS DECIMAL(20,2)) AS refunds,
       COUNT(*) AS transactions
FROM p GROUP BY 1
"""

REVENUE_BY_METHOD_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments
           WHERE CAST(created_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' AND amount > 0)
SELECT method, CAST(SUM(amount) AS DECIMAL(20,2)) AS total, COUNT(*) AS payment_count FROM p GROUP BY method
"""

OCCUPANCY_DAILY_SQL = """
SELECT check_in_date AS day, COUNT(*) AS bookings,
       SUM(date_diff('day', check_in_date, check_out_date)) AS total_nights,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM bookings
WHERE check_in_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  AND status IS NOT NULL AND status NOT IN ('cancelled', 'no_show')
GROUP BY 1
"""

OCCUPANCY_SUMMARY_SQL = """
SELECT COUNT(*) AS total_bookings, SUM(date_diff('day', check_in_date, check_out_date)) AS total_nights,
       CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(ROUND(AVG(date_diff('day', check_in_date, check_out_date)), 4) AS DECIMAL(14,4)) AS avg_stay_length,
       SUM(CASE WHEN status = 'cancelled' THEN 1 ELSE 0 END) AS cancellations,
       SUM(CASE WHEN status = 'no_show' THEN 1 ELSE 0 END) AS no_shows
FROM bookings WHERE check_in_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
"""

MOVEMENT_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE check_in_date = DATE '2024-06-30' AND status IN ('confirmed', 'pending')) AS arrivals,
       COUNT(*) FILTER (WHERE check_out_date = DATE '2024-06-30' AND status = 'checked_in') AS departures
FROM bookings
"""

RECEIVABLES_SQL = """
SELECT COUNT(*) AS receivable_count,
       CAST(COALESCE(SUM(total_amount - COALESCE(amount_paid, 0)), 0) AS DECIMAL(21,2)) AS receivable_total
FROM bookings
WHERE status IN ('confirmed', 'checked_in') AND total_amount - COALESCE(amount_paid, 0) > 0
"""

OPEN_WORK_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM maintenance_requests WHERE status IN ('open', 'assigned', 'in_progress')) AS open_tickets,
       (SELECT COUNT(*) FROM housekeeping_tasks WHERE status IN ('pending', 'in_progress')) AS open_tasks
"""

ROOM_STATUS_COUNTS_SQL = """
SELECT status, COUNT(*) AS room_count FROM rooms WHERE is_active GROUP BY status
"""

LOST_FOUND_STATUS_COUNTS_SQL = """
SELECT status, COUNT(*) AS item_count FROM lost_found GROUP BY status
"""

OCCUPANCY_RATE_SQL = """
WITH r AS (SELECT COUNT(*) FILTER (WHERE status = 'occupied') AS occupied_rooms,
                  COUNT(*) FILTER (WHERE is_active AND status <> 'out_of_order') AS sellable_rooms FROM rooms)
SELECT occupied_rooms, sellable_rooms,
       CAST(CASE WHEN sellable_rooms = 0 THEN 0
                 ELSE ROUND(CAST(occupied_rooms AS DECIMAL(20,6)) * 100 / sellable_rooms, 1) END AS DECIMAL(7,1))
           AS occupancy_rate
FROM r
"""
