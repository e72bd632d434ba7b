"""The next snapshot: every exported table as the whole request log leaves it.

Each table is its stored rows with the changes of the log's commands put in,
less deleted rows, plus the rows that commands create.  Both parts come from
the same steps as the single jobs, and the steps that several tables need
(parsing the log, booking replay, intake, guest resolution) run once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostelry.plans import billing, bookings, governance, intake, operations, postings
from hostelry.plans.postings import Output, new_id
from hostelry.session import materialize
from hostelry.sources.request_log import parsed
from hostelry.sources.schemas import EXPORTED
from hostelry.sources.snapshot import Tables, typed


def next_snapshot(t: Tables, out: Output) -> DataFrame:
    """Write the next snapshot and return rows before, added, removed and after, per table.

    Besides the eleven tables, ``out`` gets the invoices of check-outs, audit
    rows, and the commands that were refused with their reasons.
    """
    t = t.override(request_log=parsed(t.request_log))
    replayed = bookings.replay(t)
    replayed["invoices"] = materialize(replayed["invoices"], "replayed-invoices")
    events = operations.room_events(t, bookings.stay_events(replayed["outcomes"], replayed["invoices"]))
    kept = {
        "room_types": t.room_types,
        "pricing_rules": t.pricing_rules.join(governance.delete_pricing_rules(t).select("id"), "id", "left_semi"),
        "staff": with_changes(t.staff, governance.update_roster(t).select(F.col("staff_id").alias("id"), "last_login")),
        "rooms": with_changes(t.rooms, operations.board_from_events(t.rooms, events).select(F.col("room_id").alias("id"), "status")),
        "guests": with_changes(t.guests, intake.guest_changes(t).withColumnRenamed("guest_id", "id")),
        "bookings": _cancelled_by_guests(t, bookings.next_snapshot(t, replayed["bookings"])),
        "payments": t.payments_once,
        "extra_charges": t.extra_charges,
        "housekeeping_tasks": with_changes(t.housekeeping_tasks,
                                           operations.replay_housekeeping(t).withColumnRenamed("task_id", "id")),
        "maintenance_requests": with_changes(t.maintenance_requests,
                                             operations.replay_maintenance(t).withColumnRenamed("ticket_id", "id")),
        "lost_found": with_changes(t.lost_found, operations.replay_lost_found(t).withColumnRenamed("item_id", "id")),
    }
    added = {name: out.store(name, _all(name, parts), f"added/{name}") for name, parts in _new_rows(t, replayed).items()}
    counts = []
    for name in EXPORTED:
        rows = typed(kept[name].dropDuplicates(["id"]), name)
        after = out.write(name, rows.unionByName(added[name]) if name in added else rows)
        before = getattr(t, name).select("id").distinct().count()
        new, now = added[name].count() if name in added else 0, after.count()
        counts.append((name, before, new, before + new - now, now))

    out.write("invoices", postings.invoice_rows(replayed["invoices"], "seq"))
    out.store("audit_logs", governance.audit_rows(t).withColumn("id", F.col("seq")))
    out.write("rejects", refused(t))
    return t.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_added bigint, "
                                           "rows_removed bigint, rows_after bigint")


def with_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """All rows of ``table``, with the columns of ``changes`` put in where it names their ``id``."""
    new = [c for c in changes.columns if c != "id"]
    joined = table.join(changes.select("id", F.struct(*new).alias("_new")), "id", "left")
    return joined.select(*[F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c)
                           if c in new else F.col(c) for c in table.columns])


def _all(name: str, parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [typed(part, name) for part in parts])


def _new_rows(t: Tables, replayed: dict[str, DataFrame]) -> dict[str, list[DataFrame]]:
    desk_guests = intake.append_guests(t).filter("reject_reason IS NULL").join(
        t.request_log.select("seq", "ts").distinct(), "seq")
    cleans = replayed["invoices"].filter("room_id IS NOT NULL").select(
        "seq", "room_id", F.lit("checkout_clean").alias("task_type"), F.lit("pending").alias("status"),
        F.lit("high").alias("priority"), F.col("issued_by").alias("requested_by"), F.col("issued_at").alias("created_at"))
    return {
        "guests": [postings.web_guests(t), postings.desk_guests(t), postings.keyed_guests(t, desk_guests)],
        "bookings": [postings.web_bookings(t), postings.desk_bookings(t)],
        "payments": [postings.ledger_rows(t, billing.post_payments(t)), postings.ledger_rows(t, billing.post_refunds(t))],
        "extra_charges": [billing.post_extra_charges(t).withColumn("id", new_id(t.extra_charges))],
        "housekeeping_tasks": [rows.withColumn("id", new_id(t.housekeeping_tasks))
                               for rows in (operations.created_tasks(t), cleans)],
        "maintenance_requests": [operations.created_tickets(t).withColumn("id", new_id(t.maintenance_requests))],
        "lost_found": [postings.new_items(t)],
    }


def _cancelled_by_guests(t: Tables, settled: DataFrame) -> DataFrame:
    """Cancel what guests cancelled, unless a later staff command set the status or the guest is in house or gone."""
    asked = bookings.guest_cancellations(t).filter("accepted").join(
        t.request_log.filter("op = 'guest_cancel'").select("seq", "ts").distinct(), "seq").select(
        F.col("booking_id").alias("id"), F.col("seq").alias("_asked"), F.col("ts").alias("_at"))
    staff = t.once(bookings.replay_commands).filter("applied AND kind IS NOT NULL").groupBy(
        F.col("booking_id").alias("id")).agg(F.max("seq").alias("_last"))
    applies = (F.col("_asked") > F.coalesce("_last", F.lit(-1))) & ~F.coalesce(
        F.col("status").isin(bookings.NOT_CANCELLABLE), F.lit(False))
    joined = settled.join(asked, "id", "left").join(staff, "id", "left")
    return joined.withColumns({"status": F.when(applies, "cancelled").otherwise(F.col("status")),
                               "cancelled_at": F.when(applies, F.col("_at")).otherwise(F.col("cancelled_at"))})


def refused(t: Tables) -> DataFrame:
    """(seq, op, reject_reason) of every command that changed nothing because it was not valid or not allowed."""
    judged = {"web_booking": t.once(intake.web_intake), "desk_booking": t.once(intake.desk_intake),
              "guest_create": intake.append_guests(t), "guest_cancel": bookings.guest_cancellations(t),
              "ticket_create": operations.judged_tickets(t), "item_log": operations.judged_items(t)}
    rows = [t.once(bookings.replay_commands).filter("NOT applied").select("seq", "op", "reject_reason")]
    rows += [df.filter("reject_reason IS NOT NULL").select("seq", F.lit(op).alias("op"), "reject_reason")
             for op, df in judged.items()]
    return reduce(DataFrame.unionByName, rows)
