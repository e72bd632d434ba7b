"""Jobs that write what the log's commands change.

Each job judges its commands once, writes the outcome below a folder of its
own, and derives every other table from that written copy: rows to append,
changed rows with all their columns, events for rooms, rejects and audit
rows.  It returns the outcome.

Rows of stored tables are written with their declared columns and types.

New bookings are numbered in the order of their requests (``assign_keys``).
Other new rows take the greatest stored id plus the ``seq`` of their command as
id.  Their references hold the same ``seq``, one character longer than those
drawn at the front desk.  So keys never meet, need no numbering step, and come
out the same when a job runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.functions import body as B
from hostelry.plans import billing, bookings, governance, intake, listings, operations, rooming
from hostelry.sources.request_log import commands, valid
from hostelry.sources.snapshot import Tables, typed


class Output:
    """The tables one job writes, as ``<folder>/<name>.parquet``."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}.parquet"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def store(self, table: str, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Write rows of a declared table, by default under the table's name."""
        return self.write(name or table, typed(rows, table))


# Keys ------------------------------------------------------------------------

def new_id(table: DataFrame) -> Column:
    """Id of the row that the command ``seq`` appends to ``table``."""
    return F.col("seq") + F.lit(table.agg(F.max("id")).first()[0] or 0)


def reference(prefix: str, width: int) -> Column:
    return F.concat(F.lit(prefix), intake.base36(F.col("seq"), width))


def guest_uuid() -> Column:
    """A name-based UUID of the command that creates the guest."""
    digest = F.md5(F.concat_ws("/", F.lit("guest"), "seq", "ts").cast("binary"))
    return F.regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5")


def invoice_rows(invoices: DataFrame, command: str | None = None) -> DataFrame:
    """Rows of the invoices table, numbered by year and id.

    Invoices of a logged check-out take an odd id from its ``command`` number,
    those of earlier stays an even one from the booking, so the two never meet.
    """
    key = F.col(command) * 2 + 1 if command else F.col("booking_id") * 2
    number = F.concat_ws("-", F.lit("INV"), F.year("issued_at"), F.lpad(key.cast("string"), 19, "0"))
    return typed(invoices.withColumns({"id": key, "invoice_number": number, "total_amount": F.col("total"),
                                       "amount_paid": F.col("paid")}), "invoices")


# Rows ------------------------------------------------------------------------

def changed_rows(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``table`` that ``changes`` names by ``id``, with its other columns put in."""
    new = [c for c in changes.columns if c != "id"]
    joined = table.join(changes.select("id", F.struct(*new).alias("_new")), "id")
    return joined.select(*[F.col(f"_new.{c}").alias(c) if c in new else F.col(c) for c in table.columns])


def raised(t: Tables, rows: DataFrame, column: str, value: str) -> DataFrame:
    """Bookings named by ``rows`` whose ``column`` rises by the sum of ``value``."""
    sums = rows.groupBy(F.col("booking_id").alias("id")).agg(F.sum(value).alias("_sum"))
    return t.bookings.join(sums, "id").withColumn(column, F.coalesce(column, F.lit(0)) + F.col("_sum"))


def audit_rows(t: Tables, op: str, action: str) -> DataFrame:
    """One audit row per command of ``op``, applied or not."""
    return commands(t.request_log, op).select(
        F.col("seq").alias("id"), "staff_id", F.lit(action).alias("action"), F.lit("booking").alias("entity_type"),
        "entity_id",
        F.col("body").alias("details"), "ip_address", F.col("ts").alias("created_at"))


def _room_events(rows: DataFrame, status: str) -> DataFrame:
    return rows.filter(F.col("room_id").isNotNull()).select("room_id", "seq", F.lit(status).alias("status"))


# Money -----------------------------------------------------------------------

def post_payments(t: Tables, out: Output) -> DataFrame:
    posted = out.write("posted", billing.post_payments(t))
    _append_ledger(t, out, posted)
    out.write("rejects", billing.rejected_payments(t))
    return posted


def post_refunds(t: Tables, out: Output) -> DataFrame:
    posted = out.write("posted", billing.post_refunds(t))
    _append_ledger(t, out, posted)
    return posted


def _append_ledger(t: Tables, out: Output, posted: DataFrame) -> None:
    out.store("payments", ledger_rows(t, posted))
    out.store("bookings", raised(t, posted, "amount_paid", "amount"))


def ledger_rows(t: Tables, posted: DataFrame) -> DataFrame:
    return posted.withColumns({"id": new_id(t.payments), "payment_ref": reference("PAY-", 9)})


def post_extra_charges(t: Tables, out: Output) -> DataFrame:
    posted = out.write("posted", billing.post_extra_charges(t))
    out.store("extra_charges", posted.withColumn("id", new_id(t.extra_charges)))
    out.store("bookings", raised(t, posted, "extra_charges", "line_value"))
    return posted


def build_invoices(t: Tables, out: Output) -> DataFrame:
    built = out.write("built", billing.build_invoices(t))
    left = t.bookings.select(F.col("id").alias("booking_id"), F.col("checked_out_at").alias("issued_at"),
                             F.col("checked_out_by").alias("issued_by")).dropDuplicates(["booking_id"])
    out.write("invoices", invoice_rows(built.join(left, "booking_id")))
    return built


# Booking status --------------------------------------------------------------

def cancel_bookings(t: Tables, out: Output) -> DataFrame:
    judged = out.write("outcomes", bookings.cancel_bookings(t))
    changes = judged.filter("applied").select(F.col("booking_id").alias("id"), F.col("status_after").alias("status"),
                                              "cancelled_at")
    out.store("bookings", changed_rows(t.bookings, changes))
    out.store("audit_logs", audit_rows(t, "cancel", "CANCEL_BOOKING"))
    return judged


def mark_no_shows(t: Tables, out: Output) -> DataFrame:
    judged = out.write("outcomes", bookings.mark_no_shows(t))
    changes = judged.filter("applied").select(F.col("booking_id").alias("id"), F.col("status_after").alias("status"))
    out.store("bookings", changed_rows(t.bookings, changes))
    out.store("audit_logs", audit_rows(t, "no_show", "MARK_NO_SHOW"))
    return judged


def check_in_guests(t: Tables, out: Output) -> DataFrame:
    judged = out.write("outcomes", bookings.check_in_guests(t))
    applied = judged.filter("applied")
    said = valid(commands(t.request_log, "check_in")).select("seq", B.text("notes").alias("_note"))
    before = t.bookings.select(F.col("id").alias("booking_id"), "internal_notes")
    arrived = out.store("bookings", changed_rows(t.bookings, applied.join(said, "seq").join(before, "booking_id").select(
        F.col("booking_id").alias("id"), F.col("status_after").alias("status"), "checked_in_at", "checked_in_by",
        "room_id", F.coalesce("_note", "internal_notes").alias("internal_notes"))))
    out.write("room_events", _room_events(applied.filter("room_occupied"), "occupied"))
    signed = valid(commands(t.request_log, "check_in")).join(applied.filter("signature").select("seq"), "seq")
    out.write("signatures", signed.select(
        F.col("seq").alias("id"), F.col("entity_id").alias("booking_id"), B.text("signature_data").alias("signature_data"),
        F.col("ts").alias("signed_at"), F.col("staff_id").alias("signed_by_staff"))
        .join(arrived.select(F.col("id").alias("booking_id"), "guest_id"), "booking_id"))
    return judged


def checkout_billing(t: Tables, out: Output) -> DataFrame:
    judged = out.write("outcomes", bookings.checkout_billing(t))
    applied = judged.filter("applied")
    gone = out.store("bookings", changed_rows(t.bookings, applied.select(
        F.col("booking_id").alias("id"), F.lit("checked_out").alias("status"), "checked_out_at", "checked_out_by")))
    dirty = out.write("room_events", _room_events(applied, "dirty"))
    cleans = dirty.join(applied.select("seq", "checked_out_at", "checked_out_by"), "seq").select(
        new_id(t.housekeeping_tasks).alias("id"), "room_id", F.lit("checkout_clean").alias("task_type"),
        F.lit("pending").alias("status"), F.lit("high").alias("priority"),
        F.col("checked_out_by").alias("requested_by"), F.col("checked_out_at").alias("created_at"))
    out.store("housekeeping_tasks", cleans)
    guests = gone.select(F.col("id").alias("booking_id"), "guest_id", "tax_amount")
    out.write("invoices", invoice_rows(applied.join(guests, "booking_id").withColumns({
        "status": F.col("invoice_status"), "issued_by": F.col("checked_out_by"), "issued_at": F.col("checked_out_at")}),
        "seq"))
    out.store("audit_logs", audit_rows(t, "check_out", "CHECK_OUT").join(applied.select(F.col("seq").alias("id")), "id"))
    return judged


def replay_booking_commands(t: Tables, out: Output) -> DataFrame:
    """The next snapshot of bookings, with everything its commands leave behind."""
    results = bookings.replay(t)
    changed = out.write("changes", results["bookings"])
    outcomes = results["outcomes"]
    applied = outcomes.filter("applied")
    out.write("outcomes", outcomes.select("seq", "ts", "op", "booking_id", "applied", "reject_reason"))
    out.store("bookings", bookings.next_snapshot(t, changed))

    guests = t.bookings.select(F.col("id").alias("booking_id"), "guest_id")
    money = applied.filter(F.col("paid_delta").isNotNull()).join(guests, "booking_id")
    refund = F.col("op") == "refund"
    out.store("payments", ledger_rows(t, money.select(
        "seq", "booking_id", "guest_id", F.col("paid_delta").alias("amount"),
        F.when(refund, "refund").otherwise(B.text("method")).alias("method"),
        F.when(refund, "refund").when(B.non_empty("type"), B.text("type")).alias("type"),
        F.when(refund, B.text("reason")).alias("notes"), F.col("staff_id").alias("processed_by"),
        F.col("ts").alias("created_at"))))
    _, amount, quantity = billing.charge_fields()
    out.store("extra_charges", applied.filter(F.col("op") == "extra_charge").select(
        new_id(t.extra_charges).alias("id"), "booking_id", B.text("description").alias("description"),
        amount.alias("amount"), quantity.alias("quantity"), F.col("staff_id").alias("added_by"),
        F.col("ts").alias("created_at")))
    out.write("invoices", invoice_rows(results["invoices"], "seq"))
    out.write("room_events", results["room_events"])
    out.store("audit_logs", governance.audit_rows(t, bookings.BOOKING_OPS).withColumnRenamed("seq", "id"))
    return changed


# Intake ----------------------------------------------------------------------

def _booking_rows(t: Tables, accepted: DataFrame) -> DataFrame:
    return accepted.join(t.once(intake.assign_keys), "seq").withColumns({
        "id": F.col("booking_id"), "status": F.lit("confirmed"), "base_price_per_night": F.col("price_per_night"),
        "created_at": F.col("ts"), "confirmed_at": F.col("ts")})


def keyed_guests(t: Tables, new: DataFrame) -> DataFrame:
    return new.withColumns({"id": new_id(t.guests), "uuid": guest_uuid(), "created_at": F.col("ts")})


def resolve_guests(t: Tables, out: Output) -> DataFrame:
    resolved = out.write("resolved", intake.resolve_guests(t))
    _write_guests(t, out)
    return resolved


def _write_guests(t: Tables, out: Output) -> None:
    """New guests of web requests, and matched guests with the names and phone given last."""
    out.store("guests", web_guests(t), "new_guests")
    out.store("guests", changed_rows(t.guests, intake.guest_updates(t).filter("not is_new").select(
        F.substring("guest_key", 3, 19).cast("bigint").alias("id"), "first_name", "last_name", "phone")), "changed_guests")


def web_guests(t: Tables) -> DataFrame:
    """Guests that web requests create, with the names and phone of their last request."""
    return keyed_guests(t, intake.guest_updates(t).filter("is_new").withColumn(
        "seq", F.substring("guest_key", 3, 19).cast("bigint")))


def web_bookings(t: Tables) -> DataFrame:
    top = t.guests.agg(F.max("id")).first()[0] or 0
    number = F.substring("guest_key", 3, 19).cast("bigint")
    guest = F.when(F.col("guest_key").startswith("s:"), number + F.lit(top)).otherwise(number)
    asked = commands(t.request_log, "web_booking").select("seq", B.text("special_requests").alias("special_requests"))
    return _booking_rows(t, t.once(intake.web_intake).filter("accepted").join(asked, "seq").withColumns(
        {"guest_id": guest, "source": F.lit("website")}))


def web_booking_intake(t: Tables, out: Output) -> DataFrame:
    requests = t.once(intake.web_intake)
    out.store("bookings", web_bookings(t))
    _write_guests(t, out)
    out.write("rejects", requests.filter("not accepted").select("seq", "ts", "reject_reason"))
    return requests.drop("ts")


def desk_requests(t: Tables) -> DataFrame:
    """Accepted desk requests with all that was asked for; ``guest_id`` is null where a guest is new."""
    asked = valid(commands(t.request_log, "desk_booking")).select(
        "seq", F.col("staff_id").alias("created_by"), B.date("check_in_date").alias("check_in_date"),
        B.date("check_out_date").alias("check_out_date"), B.integer("adults").alias("adults"),
        B.integer("children").alias("children"), B.text("special_requests").alias("special_requests"),
        B.text("internal_notes").alias("internal_notes"),
        *[B.text(c).alias(c) for c in ("first_name", "last_name", "email", "phone", "nationality", "id_type",
                                       "id_number")])
    return t.once(intake.desk_intake).filter("accepted").join(asked, "seq")


def desk_bookings(t: Tables) -> DataFrame:
    return _booking_rows(t, desk_requests(t).withColumn("guest_id", F.coalesce("guest_id", new_id(t.guests))))


def desk_guests(t: Tables) -> DataFrame:
    return keyed_guests(t, desk_requests(t).filter(F.col("guest_id").isNull()).drop("is_vip"))


def desk_booking_intake(t: Tables, out: Output) -> DataFrame:
    requests = t.once(intake.desk_intake)
    out.store("bookings", desk_bookings(t))
    out.store("guests", desk_guests(t), "new_guests")
    out.write("room_events", _room_events(requests.filter("accepted"), "occupied"))
    return requests.drop("ts")


def append_guests(t: Tables, out: Output) -> DataFrame:
    judged = out.write("outcomes", intake.append_guests(t))
    times = commands(t.request_log, "guest_create").select("seq", "ts")
    out.store("guests", keyed_guests(t, judged.filter(F.col("reject_reason").isNull()).join(times, "seq")))
    return judged


def assign_rooms(t: Tables, out: Output) -> DataFrame:
    """Rooms for bookings without one, and those bookings with their new rooms."""
    found = out.write("assignments", rooming.assign_rooms(t))
    out.store("bookings", changed_rows(t.bookings, found.filter("room_id IS NOT NULL").withColumnRenamed("booking_id", "id")))
    return found


# Rooms, tasks, tickets and items ---------------------------------------------

def add_room_images(t: Tables, out: Output) -> DataFrame:
    """New images; no stored images exist, so the command's ``seq`` is the id."""
    images = listings.room_images(t)
    out.store("room_type_images", images.withColumns(
        {"id": F.col("seq"), "uploaded_by": F.col("staff_id"), "created_at": F.col("ts")}))
    return listings.add_room_images(t)


def replay_housekeeping(t: Tables, out: Output) -> DataFrame:
    changes = out.write("changes", operations.replay_housekeeping(t))
    out.store("housekeeping_tasks", changed_rows(t.housekeeping_tasks, changes.withColumnRenamed("task_id", "id")),
              "changed_tasks")
    out.store("housekeeping_tasks", operations.created_tasks(t).withColumn("id", new_id(t.housekeeping_tasks)), "new_tasks")
    out.write("room_events", operations.cleaned_rooms(t))
    return changes


def replay_maintenance(t: Tables, out: Output) -> DataFrame:
    changes = out.write("changes", operations.replay_maintenance(t))
    out.store("maintenance_requests", changed_rows(t.maintenance_requests, changes.withColumnRenamed("ticket_id", "id")),
              "changed_tickets")
    out.store("maintenance_requests", operations.created_tickets(t).withColumn("id", new_id(t.maintenance_requests)),
              "new_tickets")
    out.write("room_events", operations.repaired_rooms(t))
    return changes


def replay_lost_found(t: Tables, out: Output) -> DataFrame:
    changes = out.write("changes", operations.replay_lost_found(t))
    out.store("lost_found", changed_rows(t.lost_found, changes.withColumnRenamed("item_id", "id")), "changed_items")
    out.store("lost_found", new_items(t), "new_items")
    return changes.drop("signature_data")


def new_items(t: Tables) -> DataFrame:
    return operations.logged_items(t).withColumns({"id": new_id(t.lost_found), "item_ref": reference("LF-", 7)})


# Governance ------------------------------------------------------------------

def audit_trail(t: Tables, out: Output) -> DataFrame:
    rows = out.write("audit_rows", governance.audit_rows(t))
    out.store("audit_logs", rows.withColumn("id", F.col("seq")))
    return rows.drop("details")


def update_roster(t: Tables, out: Output) -> DataFrame:
    roster = out.write("roster", governance.update_roster(t))
    out.store("staff", changed_rows(t.staff, roster.select(F.col("staff_id").alias("id"), "last_login").distinct()))
    return roster


def upsert_settings(t: Tables, out: Output) -> DataFrame:
    out.write("hotel_settings", governance.settings_table(t))
    return governance.upsert_settings(t)
