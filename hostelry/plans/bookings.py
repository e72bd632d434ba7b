"""Booking status workflows and the ordered replay of booking commands.

Single-kind operators (cancel, no-show, check-in, check-out, upgrade, edits)
judge a command batch against the snapshot.  ``replay`` applies every kind in
``seq`` order per booking.

The replay never gathers a booking's commands into one list.  Money commands
are unguarded, so their effect is a sum.  Only the status is sequential, and
its machine is shallow: after a status edit (or from the snapshot) at most
two guarded commands can fire before the state is absorbing (open ->
cancelled | no_show -> cancelled | checked_in -> checked_out).  So each
segment between status edits is settled with two minimums of ``seq``, all in
one shuffle by booking, and the last write of every other column is a ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostelry.functions import body as B
from hostelry.plans.billing import (booking_commands, charge_fields, charge_totals, discount_fields,
                                    invoice_columns, ordered_notes, payment_fields, refund_fields)
from hostelry.sources.request_log import commands
from hostelry.sources.schemas import BOOKING_STATUSES
from hostelry.sources.snapshot import Tables

OPEN = ["confirmed", "pending"]
NOT_CANCELLABLE = ["checked_in", "checked_out", "cancelled"]
EDITABLE = ["check_in_date", "check_out_date", "adults", "children", "room_id", "special_requests",
            "internal_notes", "is_vip", "status"]
STATUS_OPS = ["cancel", "no_show", "check_in", "check_out", "update_booking"]
BOOKING_OPS = [*STATUS_OPS, "upgrade", "set_vip", "payment", "refund", "discount", "extra_charge"]


# Single-kind workflows -----------------------------------------------------

def _first_command(cmds: DataFrame) -> DataFrame:
    first = cmds.groupBy("booking_id").agg(F.min("seq").alias("_first"))
    return cmds.join(first, "booking_id").withColumn("_is_first", F.col("seq") == F.col("_first"))


def cancel_bookings(t: Tables) -> DataFrame:
    cmds = _first_command(booking_commands(t, "cancel", require_json=False))
    ok = F.col("bk_status").isNotNull() & ~F.col("bk_status").isin(NOT_CANCELLABLE)
    applied = F.col("_is_first") & ok
    return cmds.select("seq", "booking_id", applied.alias("applied"),
                       F.when(ok, F.lit("cancelled")).otherwise(F.col("bk_status")).alias("status_after"),
                       F.when(applied, F.col("ts")).alias("cancelled_at"))


def mark_no_shows(t: Tables) -> DataFrame:
    cmds = _first_command(booking_commands(t, "no_show", require_json=False))
    ok = F.coalesce(F.col("bk_status").isin(OPEN), F.lit(False))
    return cmds.select("seq", "booking_id", (F.col("_is_first") & ok).alias("applied"),
                       F.when(ok, F.lit("no_show")).otherwise(F.col("bk_status")).alias("status_after"))


def check_in_guests(t: Tables) -> DataFrame:
    cmds = _first_command(booking_commands(t, "check_in"))
    ok = F.coalesce(F.col("bk_status").isin(OPEN), F.lit(False))
    applied = F.col("_is_first") & ok
    room = F.coalesce(B.long("room_id"), F.col("bk_room_id"))
    return cmds.select(
        "seq", "booking_id", applied.alias("applied"),
        F.when(ok, F.lit("checked_in")).otherwise(F.col("bk_status")).alias("status_after"),
        F.when(applied, F.col("ts")).alias("checked_in_at"), F.when(applied, F.col("staff_id")).alias("checked_in_by"),
        F.when(applied, room).alias("room_id"),
        (applied & B.non_empty("signature_data")).alias("signature"),
        (applied & B.long("room_id").isNotNull()).alias("room_occupied"))


def checkout_billing(t: Tables) -> DataFrame:
    cmds = _first_command(booking_commands(t, "check_out", require_json=False))
    applied = F.col("_is_first") & F.coalesce(F.col("bk_status") == "checked_in", F.lit(False))
    bk = t.bookings.select(F.col("id").alias("booking_id"), "total_room_cost", "tax_amount", "total_amount",
                           "amount_paid")
    j = cmds.join(bk, "booking_id").join(charge_totals(t).withColumnRenamed("extras", "_lines"), "booking_id", "left")
    inv = j.select("*", *invoice_columns(F.col("_lines"), F.col("total_room_cost"), F.col("tax_amount"),
                                         F.col("total_amount"), F.col("amount_paid").cast("decimal(10,2)")))
    return inv.select("seq", "booking_id", applied.alias("applied"),
                      F.when(applied, F.col("ts")).alias("checked_out_at"),
                      F.when(applied, F.col("staff_id")).alias("checked_out_by"),
                      F.when(applied, F.col("bk_room_id")).alias("room_id"),
                      *[F.when(applied, F.col(c)).alias(c) for c in ("extras", "subtotal", "total", "paid")],
                      F.when(applied, F.col("status")).alias("invoice_status"))


def upgrade_rooms(t: Tables) -> DataFrame:
    cmds = booking_commands(t, "upgrade").withColumn("_type", B.long("room_type_id"))
    types = t.room_types.select(F.col("id").alias("_type"))
    cmds = cmds.join(types, "_type")
    reason = F.when(F.length(B.text("reason")) > 0, B.text("reason")).otherwise(F.lit("Room upgrade"))
    room = B.long("room_id")
    agg = cmds.groupBy("booking_id", "bk_room_id", "bk_notes").agg(
        F.max_by("_type", "seq").alias("room_type_id"),
        F.max_by(room, F.when(room.isNotNull(), F.col("seq"))).alias("_room"),
        ordered_notes(F.concat(F.lit(" | Upgraded: "), reason), F.col("seq")).alias("_n"),
        F.count(F.lit(1)).alias("upgrades"))
    return agg.select("booking_id", "room_type_id", F.coalesce("_room", "bk_room_id").alias("room_id"),
                      F.concat(F.coalesce("bk_notes", F.lit("")), F.col("_n")).alias("internal_notes"), "upgrades")


def guest_requests(t: Tables) -> DataFrame:
    """Every guest's cancellation with the booking that has its reference, if any, and whether it names the guest's address."""
    cmds = commands(t.request_log, "guest_cancel")
    cmds = cmds.withColumn("_ref", F.upper(B.text("booking_ref"))).withColumn("_email", B.text("email"))
    bk = t.bookings.select(F.col("booking_ref").alias("_ref"), F.col("id").alias("booking_id"),
                           "status", "guest_id")
    guests = t.guests.select(F.col("id").alias("guest_id"), F.col("email").alias("_guest_email"))
    j = cmds.join(bk, "_ref", "left").join(guests, "guest_id", "left")
    return j.withColumn("email_ok", F.coalesce(F.col("_email") == F.col("_guest_email"), F.lit(False)))


def guest_cancellations(t: Tables) -> DataFrame:
    """Guest self-service cancellation, exact email match, first accepted request wins."""
    j = guest_requests(t)
    email_ok = F.col("email_ok")
    status_ok = F.coalesce(~F.col("status").isin(NOT_CANCELLABLE), F.lit(False))
    candidate = F.col("b").isNotNull() & F.col("booking_id").isNotNull() & email_ok & status_ok
    first = j.filter(candidate).groupBy("booking_id").agg(F.min("seq").alias("_first"))
    j = j.join(first, "booking_id", "left")
    reason = (F.when(F.col("b").isNull(), "bad_body")
              .when(F.col("booking_id").isNull(), "unknown_ref")
              .when(~email_ok, "email_mismatch")
              .when(~status_ok | (F.col("seq") != F.col("_first")), "bad_status"))
    return j.select("seq", F.when(F.col("b").isNotNull(), F.col("booking_id")).alias("booking_id"),
                    reason.isNull().alias("accepted"), reason.alias("reject_reason"))


# Edits ---------------------------------------------------------------------

def _edit_ok() -> Column:
    has_any = F.lit(False)
    for k in EDITABLE:
        has_any = has_any | B.has_key(k)
    status_ok = ~B.has_key("status") | B.raw("status").isNull() | B.raw("status").isin(BOOKING_STATUSES)
    return has_any & status_ok


def _write(key: str, value: Column, is_write: Column) -> Column:
    """max_by over a struct so an explicit NULL write differs from no write."""
    return F.max_by(F.struct(value.alias("v")), F.when(is_write, F.col("seq")))


def apply_booking_edits(t: Tables) -> DataFrame:
    cmds = booking_commands(t, ["update_booking", "set_vip"])
    is_upd = F.col("op") == "update_booking"
    cmds = cmds.filter(~is_upd | _edit_ok())
    vip_value = F.when(is_upd, B.boolean("is_vip")).otherwise(F.lit(True))
    typed = {"check_in_date": B.date("check_in_date"), "check_out_date": B.date("check_out_date"),
             "adults": B.integer("adults"), "children": B.integer("children"), "room_id": B.long("room_id"),
             "special_requests": B.text("special_requests"), "internal_notes": B.text("internal_notes"),
             "status": B.text("status")}
    aggs = [_write(k, v, is_upd & B.has_key(k)).alias(k) for k, v in typed.items()]
    aggs.append(_write("is_vip", vip_value, ~is_upd | B.has_key("is_vip")).alias("is_vip"))
    agg = cmds.groupBy("booking_id").agg(*aggs)
    b = t.bookings.withColumnRenamed("id", "booking_id")
    j = agg.join(b.select("booking_id", *[F.col(k).alias(f"_old_{k}") for k in [*typed, "is_vip"]]), "booking_id")

    def final(k):
        return F.when(F.col(k).isNull(), F.col(f"_old_{k}")).otherwise(F.col(f"{k}.v")).alias(k)

    out = j.select("booking_id", *[final(k) for k in [*typed, "is_vip"]])
    return out.select("booking_id", "check_in_date", "check_out_date",
                      F.datediff("check_out_date", "check_in_date").cast("int").alias("nights"), "adults",
                      "children", "room_id", "special_requests", "internal_notes", "is_vip", "status")


# Ordered replay ------------------------------------------------------------

def _kind() -> Column:
    """Status effect class of a command: U (status edit), C, N, I, O or None."""
    return (F.when((F.col("op") == "update_booking") & F.col("_edit_ok") & B.has_key("status"), "U")
            .when(F.col("op") == "cancel", "C").when(F.col("op") == "no_show", "N")
            .when(F.col("op") == "check_in", "I").when(F.col("op") == "check_out", "O"))


def _fires(state: Column) -> tuple[Column, Column, Column]:
    """For a state: may C, N/I, O fire?  (open, cancellable, in-house)."""
    open_ = F.coalesce(state.isin(OPEN), F.lit(False))
    cancellable = F.coalesce(~state.isin(NOT_CANCELLABLE), F.lit(True))
    in_house = F.coalesce(state == "checked_in", F.lit(False))
    return open_, cancellable, in_house


def _after(kind: Column) -> Column:
    return (F.when(kind == "C", "cancelled").when(kind == "N", "no_show").when(kind == "I", "checked_in")
            .when(kind == "O", "checked_out"))


def _first_firing(state: Column, min_c: Column, min_n: Column, min_i: Column, min_o: Column) -> tuple[Column, Column]:
    """(seq, kind) of the first command that fires from ``state`` given per-kind first seqs."""
    open_, cancellable, in_house = _fires(state)
    c = F.when(cancellable, min_c)
    n = F.when(open_, min_n)
    i = F.when(open_, min_i)
    o = F.when(in_house, min_o)
    first = F.least(c, n, i, o)
    kind = (F.when(first.isNull(), F.lit(None).cast("string"))
            .when(first == c, "C").when(first == n, "N").when(first == i, "I").otherwise("O"))
    return first, kind


def replay_commands(t: Tables) -> DataFrame:
    """Every distinct booking command with its outcome.

    Columns: seq, ts, op, staff_id, ip_address, b, booking_id, accepted,
    applied, reject_reason, kind, and the typed payload values.
    """
    cmds = commands(t.request_log, BOOKING_OPS)
    snap = t.settled_bookings
    known = snap.select(F.col("id").alias("entity_id"), F.lit(True).alias("_known"), F.col("status").alias("_stored"))
    cmds = cmds.join(known, "entity_id", "left").withColumnRenamed("entity_id", "booking_id")
    pay_ok, pay_amt = payment_fields()
    ref_ok, ref_amt = refund_fields()
    dis_ok, dis_amt = discount_fields()
    chg_ok, chg_amt, chg_qty = charge_fields()
    op = F.col("op")
    fields_ok = (F.when(op == "payment", pay_ok).when(op == "refund", ref_ok).when(op == "discount", dis_ok)
                 .when(op == "extra_charge", chg_ok).when(op == "update_booking", _edit_ok())
                 .when(op == "upgrade", B.long("room_type_id").isNotNull()).otherwise(F.lit(True)))
    cmds = cmds.withColumn("_edit_ok", F.coalesce(_edit_ok(), F.lit(False)))
    reason = (F.when(F.col("_known").isNull(), "unknown_booking").when(F.col("b").isNull(), "bad_body")
              .when(~F.coalesce(fields_ok, F.lit(False)), "missing_fields"))
    cmds = cmds.withColumn("reject_reason", reason).withColumn("accepted", reason.isNull()).withColumn(
        "kind", F.when(F.col("accepted"), _kind()))
    cmds = cmds.withColumns({
        "paid_delta": F.when(F.col("accepted") & (op == "payment"), pay_amt)
        .when(F.col("accepted") & (op == "refund"), ref_amt),
        "discount_delta": F.when(F.col("accepted") & (op == "discount"), dis_amt),
        "charge_delta": F.when(F.col("accepted") & (op == "extra_charge"), (chg_amt * chg_qty).cast("decimal(20,2)")),
    })

    # Only the status is sequential, so commands that never touch it are settled as they are.
    free = cmds.filter(~op.isin(STATUS_OPS)).withColumn("applied", F.col("accepted"))
    cmds = cmds.filter(op.isin(STATUS_OPS))

    # Segments: a status edit starts a new one; segment 0 starts from the snapshot status.
    w = Window.partitionBy("booking_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cmds = cmds.withColumn("segment", F.coalesce(F.max(F.when(F.col("kind") == "U", F.col("seq"))).over(w),
                                                 F.lit(0).cast("bigint")))
    within = Window.partitionBy("booking_id", "segment")
    edit = F.when((F.col("kind") == "U") & (F.col("seq") == F.col("segment")), B.text("status"))
    cmds = cmds.withColumns({**{f"_min_{k}": F.min(F.when(F.col("kind") == k, F.col("seq"))).over(within) for k in "CNIO"},
                             "_start": F.when(F.col("segment") == 0, F.col("_stored")).otherwise(F.max(edit).over(within))})
    f1, k1 = _first_firing(F.col("_start"), *[F.col(f"_min_{k}") for k in "CNIO"])
    cmds = cmds.withColumns({"_f1": f1, "_k1": k1})
    # Second firing: the first C after a no-show, or the first O after a check-in.
    follows = (F.col("seq") > F.col("_f1")) & (((F.col("_k1") == "N") & (F.col("kind") == "C"))
                                               | ((F.col("_k1") == "I") & (F.col("kind") == "O")))
    cmds = cmds.withColumn("_f2", F.min(F.when(follows, F.col("seq"))).over(within))
    cmds = cmds.withColumn("_fired", (F.col("seq") == F.col("_f1")) | F.coalesce(F.col("seq") == F.col("_f2"), F.lit(False)))
    applied = F.col("accepted") & (~F.col("kind").isin("C", "N", "I", "O") | F.col("kind").isNull()
                                   | F.coalesce(F.col("_fired"), F.lit(False)))
    return cmds.withColumn("applied", applied).withColumn(
        "reject_reason", F.when(F.col("accepted") & ~F.col("applied"), "guard").otherwise(F.col("reject_reason"))
    ).select(*free.columns).unionByName(free).drop("_known", "_edit_ok", "_stored")


def room_write() -> tuple[Column, Column]:
    """(is_write, value) of a command that sets the booking's room."""
    op = F.col("op")
    rid = B.long("room_id")
    is_write = F.col("applied") & (((op.isin("check_in", "upgrade")) & rid.isNotNull())
                                   | ((op == "update_booking") & B.has_key("room_id")))
    return is_write, rid


def vip_write() -> tuple[Column, Column]:
    """(is_write, value) of a command that sets the booking's VIP flag."""
    op = F.col("op")
    return ((op == "set_vip") | ((op == "update_booking") & B.has_key("is_vip")),
            F.when(op == "set_vip", F.lit(True)).otherwise(B.boolean("is_vip")))


def changed_status() -> tuple[Column, Column]:
    """(is_write, value) of an applied command that sets the booking's status."""
    return (F.col("kind").isin("U", "C", "N", "I", "O"),
            F.when(F.col("kind") == "U", B.text("status")).otherwise(_after(F.col("kind"))))


def replay(t: Tables) -> dict[str, DataFrame]:
    """Replay booking commands in seq order against the conformed snapshot.

    Returns ``bookings`` (final values of changed bookings, plus ``applied``),
    ``outcomes`` (every command), ``invoices`` (one per applied check-out, with
    amounts as of that check-out) and ``room_events`` (occupied on check-in
    with a named room, dirty on check-out of a booking with a room).
    """
    cmds = t.once(replay_commands)
    snap = t.settled_bookings
    op = F.col("op")
    app = cmds.filter("applied")
    room_is_write, room_value = room_write()
    vip_is_write, vip_value = vip_write()
    status_is_write, status_value = changed_status()
    agg = app.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("applied"),
        F.max_by(F.struct(status_value.alias("v")), F.when(status_is_write, F.col("seq"))).alias("_status"),
        F.max_by(F.struct(room_value.alias("v")), F.when(room_is_write, F.col("seq"))).alias("_room"),
        F.max_by(F.struct(vip_value.alias("v")), F.when(vip_is_write, F.col("seq"))).alias("_vip"),
        F.max_by(B.long("room_type_id"), F.when(op == "upgrade", F.col("seq"))).alias("_type"),
        F.sum("paid_delta").alias("_paid"), F.sum("discount_delta").alias("_disc"),
        F.sum("charge_delta").alias("_chg"))
    s = snap.select(F.col("id").alias("booking_id"), "status", "room_type_id", "room_id", "is_vip", "amount_paid",
                    "discount_amount", "total_amount", "extra_charges")
    j = agg.join(s, "booking_id")

    def keep(struct_col, old):
        return F.when(F.col(struct_col).isNull(), F.col(old)).otherwise(F.col(f"{struct_col}.v"))

    final = j.select(
        "booking_id", keep("_status", "status").alias("status"),
        F.coalesce("_type", "room_type_id").alias("room_type_id"), keep("_room", "room_id").alias("room_id"),
        keep("_vip", "is_vip").alias("is_vip"),
        (F.col("amount_paid") + F.coalesce("_paid", F.lit(0))).cast("decimal(12,2)").alias("amount_paid"),
        (F.col("discount_amount") + F.coalesce("_disc", F.lit(0))).cast("decimal(12,2)").alias("discount_amount"),
        (F.col("total_amount") - F.coalesce("_disc", F.lit(0))).cast("decimal(12,2)").alias("total_amount"),
        (F.col("extra_charges") + F.coalesce("_chg", F.lit(0))).cast("decimal(12,2)").alias("extra_charges"),
        "applied")

    # State as of each applied check-out / check-in: running sums and last room write.
    w = Window.partitionBy("booking_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    hist = app.select("booking_id", "seq", "ts", "op", "staff_id", "b", "paid_delta", "discount_delta",
                      "charge_delta", room_is_write.alias("_rw"), room_value.alias("_rv")).withColumns({
                          "_paid_before": F.sum("paid_delta").over(w),
                          "_disc_before": F.sum("discount_delta").over(w),
                          "_chg_before": F.sum("charge_delta").over(w),
                          "_room_before": F.last(F.when(F.col("_rw"), F.struct(F.col("_rv").alias("v"))),
                                                 ignorenulls=True).over(w)})
    outs = hist.filter(op == "check_out").join(
        snap.select(F.col("id").alias("booking_id"), "guest_id", "room_id", "total_room_cost", "tax_amount",
                    "total_amount", "amount_paid"), "booking_id")
    room_then = F.when(F.col("_room_before").isNull(), F.col("room_id")).otherwise(F.col("_room_before.v"))
    outs = outs.withColumn("room_id", room_then)
    invoices = outs.join(charge_totals(t), "booking_id", "left").select(
        "booking_id", "seq", "guest_id", F.col("ts").alias("issued_at"), F.col("staff_id").alias("issued_by"), "room_id",
        *invoice_columns(F.coalesce("extras", F.lit(0)) + F.coalesce("_chg_before", F.lit(0)),
                         F.col("total_room_cost"), F.col("tax_amount"),
                         F.col("total_amount") - F.coalesce("_disc_before", F.lit(0)),
                         F.col("amount_paid") + F.coalesce("_paid_before", F.lit(0)), "decimal(20,2)"))
    return {"bookings": final, "outcomes": cmds, "invoices": invoices, "room_events": stay_events(cmds, outs)}


def stay_events(outcomes: DataFrame, departures: DataFrame) -> DataFrame:
    """(room_id, seq, status): rooms that a check-in occupies or a check-out leaves dirty.

    ``departures`` has the ``seq`` and ``room_id`` of each applied check-out.
    """
    occupied = outcomes.filter(F.col("applied") & (F.col("op") == "check_in") & B.long("room_id").isNotNull()).select(
        B.long("room_id").alias("room_id"), "seq", F.lit("occupied").alias("status"))
    dirty = departures.filter(F.col("room_id").isNotNull()).select("room_id", "seq", F.lit("dirty").alias("status"))
    return occupied.unionByName(dirty)


def replay_booking_commands(t: Tables) -> DataFrame:
    return replay(t)["bookings"]


def next_snapshot(t: Tables, changed: DataFrame) -> DataFrame:
    """All conformed bookings as the replay leaves them.

    ``changed`` holds the replay's own columns; the other edited columns, the
    status times and the notes are settled here.  Notes are the text of the
    last edit or check-in that gives one, or the stored text, and every note
    appended after it.
    """
    op, ts = F.col("op"), F.col("ts")
    app = t.once(replay_commands).filter("applied")
    edited = {"check_in_date": B.date("check_in_date"), "check_out_date": B.date("check_out_date"),
              "adults": B.integer("adults"), "children": B.integer("children"),
              "special_requests": B.text("special_requests"), "internal_notes": B.text("internal_notes")}
    arrival_note = (op == "check_in") & B.given("notes")
    noted = arrival_note | ((op == "update_booking") & B.has_key("internal_notes"))
    happened = {"checked_in_at": ("check_in", ts), "checked_in_by": ("check_in", F.col("staff_id")),
                "checked_out_at": ("check_out", ts), "checked_out_by": ("check_out", F.col("staff_id")),
                "cancelled_at": ("cancel", ts)}
    writes = app.groupBy("booking_id").agg(
        *[_write(k, v, (op == "update_booking") & B.has_key(k)).alias(k) for k, v in edited.items()
          if k != "internal_notes"],
        _write("internal_notes", F.when(arrival_note, B.text("notes")).otherwise(edited["internal_notes"]),
               noted).alias("internal_notes"),
        *[_write(k, v, op == kind).alias(k) for k, (kind, v) in happened.items()],
        F.coalesce(F.max(F.when(noted, F.col("seq"))), F.lit(-1)).alias("_noted"))
    reason = F.when(F.length(B.text("reason")) > 0, B.text("reason"))
    note = (F.when(op == "upgrade", F.concat(F.lit(" | Upgraded: "), F.coalesce(reason, F.lit("Room upgrade"))))
            .when(op == "discount", F.concat(F.lit(" | Discount: "), F.coalesce(reason, F.lit("Discount applied")))))
    notes = (app.withColumn("_note", note).filter(F.col("_note").isNotNull())
             .join(writes.select("booking_id", "_noted"), "booking_id").filter(F.col("seq") > F.col("_noted"))
             .groupBy("booking_id").agg(ordered_notes(F.col("_note"), F.col("seq")).alias("_notes")))
    snap = t.settled_bookings.drop("nights", "balance_due")
    settled = [c for c in changed.columns if c not in ("booking_id", "applied")]
    j = (snap.withColumnRenamed("id", "booking_id")
         .join(changed.select("booking_id", F.struct(*settled).alias("_settled")), "booking_id", "left")
         .join(writes.select("booking_id", F.struct(*edited, *happened).alias("_writes")), "booking_id", "left")
         .join(notes, "booking_id", "left"))

    def final(c: str) -> Column:
        if c == "id":
            return F.col("booking_id").alias(c)
        if c in settled:
            return F.when(F.col("_settled").isNull(), F.col(c)).otherwise(F.col(f"_settled.{c}")).alias(c)
        if c not in edited and c not in happened:
            return F.col(c)
        value = F.when(F.col(f"_writes.{c}").isNull(), F.col(c)).otherwise(F.col(f"_writes.{c}.v"))
        if c == "internal_notes":
            value = F.when(F.col("_notes").isNull(), value).otherwise(F.concat(F.coalesce(value, F.lit("")), "_notes"))
        return value.alias(c)

    return j.select(*[final(c) for c in snap.columns])


def latest_invoices(t: Tables) -> DataFrame:
    inv = replay(t)["invoices"]
    latest = inv.groupBy("booking_id").agg(F.max_by(F.struct(*[c for c in inv.columns if c != "booking_id"]),
                                                    "seq").alias("_i"))
    return latest.select("booking_id", "_i.seq", "_i.extras", "_i.subtotal", "_i.tax_amount", "_i.discount_amount",
                         "_i.total", F.col("_i.paid").cast("decimal(20,2)").alias("paid"), "_i.status")
