"""Front-desk lists, searches, queues and folios.

Lists are whole-table answers with a ``position`` column in their documented
order (see ``hostelry.operators.ranking``); a page is a position range.
Dimension lookups (room types, staff, rooms) are left joins or inner joins as
each list requires; adaptive execution broadcasts the small sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.functions import body as B
from hostelry.functions.text import contains_any, sort_key
from hostelry.operators.ranking import first_page, listed
from hostelry.plans.reports import ARRIVING, _d, lost_item_details, payment_register
from hostelry.sources.request_log import commands, valid
from hostelry.sources.snapshot import Tables

# Work priority, most urgent first; a missing or unknown priority ranks before all.
PRIORITY_ORDER = ["urgent", "high", "normal", "low"]


def priority_rank(c: str = "priority") -> Column:
    return F.coalesce(F.array_position(F.array(*[F.lit(p) for p in PRIORITY_ORDER]), F.col(c)), F.lit(0))


def room_number_key(c: str = "room_number") -> Column:
    """Room numbers sort as text, ignoring case ('10' before '9')."""
    return F.collate(F.col(c), "UTF8_LCASE")


def _guests(t: Tables) -> DataFrame:
    return t.guests.select(F.col("id").alias("guest_id"), "first_name", "last_name", "email",
                           "phone", F.col("is_vip").alias("guest_vip"))


def _types(t: Tables) -> DataFrame:
    return t.room_types.select(F.col("id").alias("room_type_id"), F.col("name").alias("room_type_name"))


def _rooms(t: Tables) -> DataFrame:
    return t.rooms.select(F.col("id").alias("room_id"), "room_number")


def booking_details(t: Tables, bookings: DataFrame | None = None, with_type: bool = True) -> DataFrame:
    """Bookings with guest (required), room type (required) and room (optional)."""
    b = bookings if bookings is not None else t.bookings
    j = b.join(_guests(t), "guest_id")
    if with_type:
        j = j.join(_types(t), "room_type_id")
    return j.join(_rooms(t), "room_id", "left")


# Bookings ------------------------------------------------------------------

def _newest_first() -> list[Column]:
    return [F.desc_nulls_last("created_at"), F.asc("id")]


def _found_bookings(t: Tables, status=None, search=None, check_in_date=None, check_out_date=None,
                    room_id=None, room_type_id=None, vip_only=False) -> DataFrame:
    b = t.bookings
    if status is not None:
        b = b.filter(F.col("status") == status)
    if check_in_date is not None:
        b = b.filter(F.col("check_in_date") == F.lit(_d(check_in_date)))
    if check_out_date is not None:
        b = b.filter(F.col("check_out_date") == F.lit(_d(check_out_date)))
    if room_id is not None:
        b = b.filter(F.col("room_id") == room_id)
    if room_type_id is not None:
        b = b.filter(F.col("room_type_id") == room_type_id)
    if vip_only:
        b = b.filter(F.col("is_vip") == F.lit(True))
    return booking_details(t, b).filter(contains_any(["booking_ref", "first_name", "last_name", "email"], search))


def list_bookings(t: Tables, **filters) -> DataFrame:
    return listed(_found_bookings(t, **filters), _newest_first(), "id", "booking_ref", "status", "check_in_date", "check_out_date",
                  "first_name", "last_name", "email", "room_type_name", "room_number")


def paginate_bookings(t: Tables, page=1, limit=20) -> DataFrame:
    return first_page(_found_bookings(t), _newest_first(), page, limit, "id", "booking_ref", "status", "check_in_date")


def arrivals(t: Tables, as_of) -> DataFrame:
    b = t.bookings.filter((F.col("check_in_date") == F.lit(_d(as_of))) & F.col("status").isin(ARRIVING))
    j = booking_details(t, b)
    return listed(j, [F.col("is_vip").desc_nulls_last(), F.col("id")],
                  "id", "booking_ref", "is_vip", "guest_vip", "first_name", "last_name", "room_type_name",
                  "room_number", "status")


def departures(t: Tables, as_of) -> DataFrame:
    b = t.bookings.filter((F.col("check_out_date") == F.lit(_d(as_of))) & (F.col("status") == "checked_in"))
    j = booking_details(t, b)
    balance = (F.col("total_amount") - F.coalesce("amount_paid", F.lit(0))).cast("decimal(11,2)")
    return j.select("id", "booking_ref", "first_name", "last_name", "room_number", "total_amount",
                    "amount_paid", balance.alias("balance")).orderBy("id")


def overdue_arrivals(t: Tables, as_of) -> DataFrame:
    day = F.lit(_d(as_of))
    b = t.bookings.filter((F.col("check_in_date") < day) & F.col("status").isin(ARRIVING))
    j = b.join(_guests(t), "guest_id").join(_types(t), "room_type_id")
    return listed(j, [F.col("check_in_date"), F.col("id")],
                  "id", "booking_ref", "check_in_date",
                  F.datediff(day, "check_in_date").cast("int").alias("days_overdue"), "status", "first_name", "last_name")


def booking_calendar(t: Tables, start, end) -> DataFrame:
    """Stays touching the closed window [start, end], no-shows included."""
    b = t.bookings.filter((F.col("check_in_date") <= F.lit(_d(end))) & (F.col("check_out_date") >= F.lit(_d(start)))
                          & ~F.col("status").isin("cancelled", "archived") & F.col("status").isNotNull())
    j = booking_details(t, b, with_type=False)
    return listed(j, [F.col("check_in_date"), F.col("id")],
                  "id", "booking_ref", "check_in_date", "check_out_date", "status", "room_id", "room_number",
                  "first_name", "last_name")


def booking_folios(t: Tables, booking_id=None) -> DataFrame:
    """Each booking, or the one named, with its payments and charges in time order."""
    if booking_id is not None:
        own = F.col("booking_id") == booking_id
        t = t.override(bookings=t.bookings.filter(F.col("id") == booking_id), payments=t.payments.filter(own),
                       extra_charges=t.extra_charges.filter(own))
    pay = t.payments_once.groupBy("booking_id").agg(F.array_sort(F.collect_list(F.struct(
        "created_at", "id", "amount", "method", "type", "status"))).alias("_p"))
    chg = t.extra_charges.groupBy("booking_id").agg(F.array_sort(F.collect_list(F.struct(
        "created_at", "id", "description", "amount", "quantity"))).alias("_c"))
    base = booking_details(t).select(F.col("id").alias("booking_id"), "booking_ref", "first_name", "last_name",
                                     "room_type_name", "room_number")
    j = base.join(pay, "booking_id", "left").join(chg, "booking_id", "left")
    payments = F.transform(F.coalesce("_p", F.array()), lambda x: F.struct(
        x["id"].alias("id"), x["amount"].alias("amount"), x["method"].alias("method"), x["type"].alias("type"),
        x["status"].alias("status"), x["created_at"].alias("created_at")))
    charges = F.transform(F.coalesce("_c", F.array()), lambda x: F.struct(
        x["id"].alias("id"), x["description"].alias("description"), x["amount"].alias("amount"),
        x["quantity"].alias("quantity"), x["created_at"].alias("created_at")))
    return j.select("booking_id", "booking_ref", "first_name", "last_name", "room_type_name", "room_number",
                    payments.alias("payments"), charges.alias("charges"))


def bookings_by_ref(t: Tables) -> DataFrame:
    req = valid(commands(t.request_log, "guest_cancel")).select(
        "seq", F.upper(B.text("booking_ref")).alias("booking_ref"))
    j = booking_details(t, req.join(t.bookings, "booking_ref"))
    return j.select("seq", F.col("id").alias("booking_id"), "booking_ref", "status", "check_in_date",
                    "check_out_date", "first_name", "last_name", "email", "phone", "room_type_name", "room_number")


# Guests --------------------------------------------------------------------

def search_guests(t: Tables, search=None, vip_only=False) -> DataFrame:
    g = t.guests.filter(contains_any(["first_name", "last_name", "email", "phone", "id_number"], search))
    if vip_only:
        g = g.filter(F.col("is_vip") == F.lit(True))
    return listed(g, [sort_key("first_name"), F.col("id")],
                  "id", "first_name", "last_name", "email", "phone", "is_vip")


def guest_history(t: Tables, n: int = 20, guest_id=None) -> DataFrame:
    """Each guest, or the one named, with their ``n`` latest stays; the cut is a per-guest top-k."""
    if guest_id is not None:
        t = t.override(guests=t.guests.filter(F.col("id") == guest_id), bookings=t.bookings.filter(F.col("guest_id") == guest_id))
    b = t.bookings.select("guest_id", "id", "booking_ref", "check_in_date", "check_out_date", "status",
                          "total_amount")
    w = Window.partitionBy("guest_id").orderBy(F.col("check_in_date").desc_nulls_last(), F.col("id"))
    top = (b.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
           .groupBy("guest_id").agg(F.array_sort(F.collect_list(F.struct("_rn", "id", "booking_ref",
                                                                         "check_in_date", "check_out_date",
                                                                         "status", "total_amount"))).alias("_s")))
    counts = b.groupBy("guest_id").agg(F.count(F.lit(1)).alias("stay_count"))
    stays = F.transform(F.coalesce("_s", F.array()), lambda x: F.struct(
        x["id"].alias("id"), x["booking_ref"].alias("booking_ref"), x["check_in_date"].alias("check_in_date"),
        x["check_out_date"].alias("check_out_date"), x["status"].alias("status"),
        x["total_amount"].alias("total_amount")))
    g = t.guests.select(F.col("id").alias("guest_id"), "first_name", "last_name")
    return (g.join(counts, "guest_id", "left").join(top, "guest_id", "left")
            .select("guest_id", "first_name", "last_name",
                    F.coalesce("stay_count", F.lit(0)).cast("bigint").alias("stay_count"), stays.alias("stays")))


# Payments ------------------------------------------------------------------

def list_payments(t: Tables, start, end, method=None, type_=None, booking_id=None) -> DataFrame:
    if booking_id is not None:
        t = t.override(payments=t.payments.filter(F.col("booking_id") == booking_id))
    return payment_register(t, start, end, method, type_).select(
        "position", "id", "payment_ref", "booking_ref", "first_name", "last_name", "amount", "method", "type",
        "status", "processed_by_name", "created_at")


# Rooms, types and rules ----------------------------------------------------

def list_rooms(t: Tables, status=None, room_type_id=None, floor=None) -> DataFrame:
    r = t.rooms
    if status is not None:
        r = r.filter(F.col("status") == status)
    if room_type_id is not None:
        r = r.filter(F.col("room_type_id") == room_type_id)
    if floor is not None:
        r = r.filter(F.col("floor") == floor)
    types = t.room_types.select(F.col("id").alias("room_type_id"), F.col("name").alias("room_type_name"),
                                "base_price")
    j = r.join(types, "room_type_id")
    return listed(j, [room_number_key(), F.col("id")],
                  "id", "room_number", "floor", "status", "is_active", "room_type_name", "base_price")


def room_images(t: Tables) -> DataFrame:
    """Room-type images added through the log, with at most one primary per type.

    A command is accepted with valid JSON, a non-empty image_path and a known
    room type.  Only the type's highest-seq primary image stays primary.
    """
    cmds = valid(commands(t.request_log, "add_room_image")).filter(B.non_empty("image_path"))
    types = t.room_types.select(F.col("id").alias("entity_id"))
    acc = cmds.join(types, "entity_id").select(
        "seq", F.col("entity_id").alias("room_type_id"), B.text("image_path").alias("image_path"),
        B.text("caption").alias("caption"), B.flag("is_primary").alias("_wants_primary"), "staff_id", "ts")
    last_primary = acc.filter("_wants_primary").groupBy("room_type_id").agg(F.max("seq").alias("_primary_seq"))
    return (acc.join(last_primary, "room_type_id", "left")
            .withColumn("is_primary", F.coalesce(F.col("seq") == F.col("_primary_seq"), F.lit(False)))
            .withColumn("sort_order", F.lit(0).cast("int"))
            .drop("_wants_primary", "_primary_seq"))


def add_room_images(t: Tables) -> DataFrame:
    return room_images(t).select("seq", "room_type_id", "image_path", "caption", "is_primary", "sort_order")


def room_type_catalog(t: Tables, active_only: bool = True, slug: str | None = None) -> DataFrame:
    imgs = room_images(t).groupBy("room_type_id").agg(F.array_sort(F.collect_list(F.struct(
        (~F.col("is_primary")).alias("_np"), F.col("seq"), F.col("image_path")))).alias("_i"))
    types = t.room_types
    if active_only:
        types = types.filter(F.col("is_active") == F.lit(True))
    if slug is not None:
        types = types.filter(F.col("slug") == slug)
    j = types.withColumnRenamed("id", "room_type_id").join(imgs, "room_type_id", "left")
    images = F.transform(F.coalesce("_i", F.array()), lambda x: x["image_path"])
    j = j.withColumn("images", images)
    return listed(j, [F.col("sort_order"), F.col("base_price"), F.col("room_type_id")],
                  "room_type_id", "name", "slug", "base_price", "max_adults", "amenities", "images")


def list_pricing_rules(t: Tables) -> DataFrame:
    j = t.pricing_rules.join(_types(t), "room_type_id", "left")
    return listed(j, [F.col("created_at").desc_nulls_last(), F.col("id")],
                  "id", "name", "type", "room_type_id", "room_type_name", "price_override",
                  "price_modifier_pct", "start_date", "end_date", "is_active")


# Work queues ---------------------------------------------------------------

def _staff_names(t: Tables, key: str, name: str) -> DataFrame:
    return t.staff.select(F.col("id").alias(key), F.col("full_name").alias(name))


def housekeeping_queue(t: Tables, status=None, task_type=None, assigned_to=None, room_id=None,
                       viewer=None) -> DataFrame:
    """Tasks by urgency, then oldest first.

    ``viewer`` is an acting staff member (id, role); a housekeeping viewer sees
    own tasks by default, unless ``assigned_to`` is given.
    """
    tasks = t.housekeeping_tasks
    if assigned_to is None and viewer is not None and viewer[1] == "housekeeping":
        assigned_to = viewer[0]
    for col, v in (("status", status), ("task_type", task_type), ("assigned_to", assigned_to),
                   ("room_id", room_id)):
        if v is not None:
            tasks = tasks.filter(F.col(col) == v)
    rooms = t.rooms.select(F.col("id").alias("room_id"), "room_number", "room_type_id")
    j = (tasks.join(rooms, "room_id").join(_types(t), "room_type_id")
         .join(_staff_names(t, "assigned_to", "assignee_name"), "assigned_to", "left"))
    return listed(j, [priority_rank(), F.col("created_at"), F.col("id")],
                  "id", "room_number", "room_type_name", "task_type", "status", "priority", "assignee_name",
                  "created_at")


def room_cleaning_overview(t: Tables) -> DataFrame:
    """Active rooms with the status and assignee of their latest task (one task per room)."""
    latest = t.housekeeping_tasks.groupBy("room_id").agg(F.max_by(
        F.struct(F.col("status").alias("latest_task_status"), F.col("assigned_to").alias("latest_assigned_to")),
        F.struct("created_at", "id")).alias("_l"))
    r = t.rooms.filter(F.col("is_active") == F.lit(True)).withColumnRenamed("id", "room_id")
    j = r.join(latest, "room_id", "left")
    return listed(j, [F.col("floor").asc_nulls_first(), room_number_key(), F.col("room_id")],
                  "room_id", "room_number", "floor", "status", F.col("_l.latest_task_status"),
                  F.col("_l.latest_assigned_to"))


def maintenance_queue(t: Tables, ids=None, status=None, priority=None, category=None, room_id=None,
                      assigned_to=None, viewer=None) -> DataFrame:
    tickets = t.maintenance_requests
    if assigned_to is None and viewer is not None and viewer[1] == "maintenance":
        assigned_to = viewer[0]
    if ids is not None:
        tickets = tickets.filter(F.col("id").isin(list(ids)))
    for col, v in (("status", status), ("priority", priority), ("category", category), ("room_id", room_id),
                   ("assigned_to", assigned_to)):
        if v is not None:
            tickets = tickets.filter(F.col(col) == v)
    j = (tickets.join(_rooms(t), "room_id", "left")
         .join(_staff_names(t, "assigned_to", "assignee_name"), "assigned_to", "left")
         .join(_staff_names(t, "reported_by", "reporter_name"), "reported_by", "left"))
    return listed(j, [priority_rank(), F.col("created_at").desc_nulls_last(), F.col("id")],
                  "id", "title", "room_number", "category", "priority", "status", "assignee_name",
                  "reporter_name", "created_at")


# Lost and found, staff -----------------------------------------------------

def search_lost_found(t: Tables, search=None, status=None, category=None, keys=None) -> DataFrame:
    items = lost_item_details(t).filter(contains_any(["item_name", "item_ref", "description"], search))
    if status is not None:
        items = items.filter(F.col("status") == status)
    if category is not None:
        items = items.filter(F.col("category") == category)
    if keys is not None:
        keys = list(keys)
        items = items.filter(F.col("id").isin([k for k in keys if isinstance(k, int)])
                             | F.col("item_ref").isin([k for k in keys if isinstance(k, str)]))
    return listed(items, [F.col("date_found").desc_nulls_last(), F.col("id")],
                  "id", "item_ref", "item_name", "category", "status", "room_number", "guest_first_name",
                  "guest_last_name", "found_by_name", "date_found")


def list_staff(t: Tables, role=None, is_active=None, search=None) -> DataFrame:
    s = t.staff.filter(contains_any(["full_name", "email"], search))
    if role is not None:
        s = s.filter(F.col("role") == role)
    if is_active is not None:
        s = s.filter(F.col("is_active") == F.lit(bool(is_active)))
    return listed(s, [sort_key("full_name"), F.col("id")],
                  "id", "uuid", "full_name", "email", "role", "phone", "is_active", "last_login")


# Inbox ---------------------------------------------------------------------

def contact_messages(t: Tables) -> DataFrame:
    """Contact messages sent through the public site, as message rows."""
    cmds = valid(commands(t.request_log, "contact_message")).filter(
        B.non_empty("name") & B.non_empty("email") & B.non_empty("message"))
    return cmds.select("seq", B.text("name").alias("name"), B.text("email").alias("email"),
                       B.text("subject").alias("subject"), B.text("message").alias("message"),
                       F.lit("new").alias("status"), F.col("ts").alias("created_at"))


def contact_inbox(t: Tables, n: int = 100) -> DataFrame:
    """The ``n`` newest messages; a top-k, so each task keeps only its own best ``n``."""
    top = contact_messages(t).orderBy(F.col("created_at").desc_nulls_last(), F.col("seq")).limit(n)
    w = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("seq"))
    return top.withColumn("position", F.row_number().over(w).cast("bigint")).select(
        "position", "seq", "name", "email", "subject", "message", "status", "created_at")
