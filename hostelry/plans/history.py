"""Every state that a booking went through, with the span of commands in which it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.functions import body as B
from hostelry.plans.availability import stay_requests
from hostelry.plans.bookings import changed_status, guest_requests, replay_commands, room_write, vip_write
from hostelry.plans.intake import desk_intake
from hostelry.sources.snapshot import Tables

#: Columns whose change starts a new version.
VERSIONED = ["status", "room_type_id", "room_id", "check_in_date", "check_out_date", "is_vip", "total_amount", "amount_paid"]


def with_guest_cancels(t: Tables) -> Tables:
    """The tables, with each guest's own cancellation that names the right address as a staff cancellation."""
    log = t.request_log
    matched = guest_requests(t).filter("b IS NOT NULL AND booking_id IS NOT NULL AND email_ok").select("seq", "booking_id")
    asked = log.filter("op = 'guest_cancel'").join(matched, "seq").withColumns(
        {"entity_id": F.col("booking_id"), "op": F.lit("cancel")}).select(*log.columns)
    return t.override(request_log=log.filter("op <> 'guest_cancel'").unionByName(asked))


def _writes() -> dict[str, tuple[Column, Column]]:
    """Per column of a booking: (is_write, value) of an applied command."""
    op = F.col("op")
    edited = (op == "update_booking")
    return {"status": changed_status(), "room_id": room_write(), "is_vip": vip_write(),
            "room_type_id": (op == "upgrade", B.long("room_type_id")),
            **{c: (edited & B.has_key(c), B.date(c)) for c in ("check_in_date", "check_out_date")}}


def booking_versions(t: Tables) -> DataFrame:
    """One row per booking and version; version 0 is the stored booking.

    Each applied command writes some columns and adds to others.  One pass per
    booking in ``seq`` order carries the last writes and running sums forward,
    and the rows that differ from the one before are the versions.
    """
    writes = _writes()
    stored = t.settled_bookings.select(
        F.col("id").alias("booking_id"), F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("ts"),
        *[F.struct(F.col(c).alias("v")).alias(c) for c in writes], "total_amount", "amount_paid")
    changes = with_guest_cancels(t).once(replay_commands).filter("applied").select(
        "booking_id", "seq", "ts", *[F.when(wrote, F.struct(value.alias("v"))).alias(c) for c, (wrote, value) in writes.items()],
        (-F.col("discount_delta")).alias("total_amount"), F.col("paid_delta").alias("amount_paid"))

    in_order = Window.partitionBy("booking_id").orderBy(F.asc_nulls_first("seq"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = stored.unionByName(changes).select(
        "booking_id", "seq", "ts", F.struct(
            *[F.last(c, ignorenulls=True).over(so_far)["v"].alias(c) if c in writes
              else F.sum(c).over(so_far).cast("decimal(12,2)").alias(c) for c in VERSIONED]).alias("state"))
    begun = states.withColumn("_before", F.lag("state").over(in_order)).filter(
        F.col("seq").isNull() | ~F.col("state").eqNullSafe(F.col("_before")))
    return begun.select("booking_id", (F.row_number().over(in_order) - 1).cast("int").alias("version"), F.col("seq").alias("from_seq"),
                        F.lead("seq").over(in_order).alias("to_seq"), F.col("ts").alias("changed_at"), "state.*")


#: What decides which room a booking takes on which night.
STAY = ["id", "status", "room_type_id", "room_id", "check_in_date", "check_out_date"]


def last_stays(t: Tables) -> DataFrame:
    """The last version of every booking, in the columns of ``STAY``.

    Only the last write of each column counts, so no version before it is
    built.  Guests' own cancellations count if the log went through
    ``with_guest_cancels``.
    """
    writes = {c: write for c, write in _writes().items() if c in STAY}
    last = t.once(replay_commands).filter("applied").groupBy(F.col("booking_id").alias("id")).agg(
        *[F.max_by(F.struct(value.alias("v")), F.when(wrote, F.col("seq"))).alias(f"_{c}") for c, (wrote, value) in writes.items()])
    return t.settled_bookings.select(*STAY).join(last, "id", "left").select(
        *[F.when(F.col(f"_{c}").isNull(), F.col(c)).otherwise(F.col(f"_{c}.v")).alias(c) if c in writes else c for c in STAY])


def desk_stays(t: Tables) -> DataFrame:
    """Accepted desk bookings that name a room, in the columns of ``STAY``; the id is the request's negative ``seq``."""
    accepted = desk_intake(t).filter("accepted AND room_id IS NOT NULL").select("seq", "room_type_id", "room_id")
    dates = stay_requests(t).filter("op = 'desk_booking'").select(
        "seq", F.col("check_in").alias("check_in_date"), F.col("check_out").alias("check_out_date"))
    return accepted.join(dates, "seq").withColumns({"id": -F.col("seq"), "status": F.lit("confirmed")}).select(*STAY)
