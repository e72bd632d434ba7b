"""Payments, refunds, discounts, extra charges and invoices.

Each operator turns the log's commands of one kind into the rows they append
(ledger rows, charge lines) and the per-booking changes they make.  Money
commands are not ordered against each other, so their effect on a booking is
a sum: a map-side combined aggregate per booking, joined back once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostelry.functions import body as B
from hostelry.sources.request_log import commands, valid
from hostelry.sources.snapshot import Tables


def booking_commands(t: Tables, ops, require_json: bool = True) -> DataFrame:
    """Distinct commands of ``ops`` whose entity_id names a booking.

    Adds the booking's snapshot columns under ``bk_*`` names that later steps
    need (status, guest, room, notes and money columns).
    """
    cmds = commands(t.request_log, ops)
    if require_json:
        cmds = valid(cmds)
    bk = t.bookings.select(
        F.col("id").alias("entity_id"), F.col("status").alias("bk_status"), F.col("guest_id").alias("bk_guest_id"),
        F.col("room_id").alias("bk_room_id"), F.col("internal_notes").alias("bk_notes"),
        F.col("discount_amount").alias("bk_discount"), F.col("total_amount").alias("bk_total"),
        F.col("amount_paid").alias("bk_paid"), F.col("extra_charges").alias("bk_extras"))
    return cmds.join(bk, "entity_id").withColumnRenamed("entity_id", "booking_id")


def _nonzero(c: Column) -> Column:
    return F.coalesce(c != 0, F.lit(False))


def payment_fields() -> tuple[Column, Column]:
    """(accepted, amount) of a payment command."""
    amount = B.number("amount")
    return _nonzero(amount) & B.non_empty("method"), B.money("amount").cast("decimal(10,2)")


def refund_fields() -> tuple[Column, Column]:
    amount = B.number("amount")
    return _nonzero(amount), (-B.money("amount")).cast("decimal(10,2)")


def discount_fields() -> tuple[Column, Column]:
    amount = B.number("discount_amount")
    return _nonzero(amount), B.money("discount_amount").cast("decimal(10,2)")


def charge_fields() -> tuple[Column, Column, Column]:
    """(accepted, amount, quantity) of an extra charge command; quantity 0 or missing is 1."""
    amount = B.number("amount")
    qty = B.integer("quantity")
    qty = F.when(qty.isNull() | (qty == 0), F.lit(1)).otherwise(qty)
    return _nonzero(amount) & B.non_empty("description"), B.money("amount").cast("decimal(10,2)"), qty


def post_payments(t: Tables) -> DataFrame:
    ok, amount = payment_fields()
    cmds = booking_commands(t, "payment").filter(ok)
    typ = F.when(B.non_empty("type"), B.text("type")).otherwise(F.lit("full_payment"))
    return cmds.select("seq", "booking_id", F.col("bk_guest_id").alias("guest_id"), amount.alias("amount"),
                       B.text("method").alias("method"), typ.alias("type"), F.lit("completed").alias("status"),
                       F.col("staff_id").alias("processed_by"), F.col("ts").alias("created_at"))


def rejected_payments(t: Tables) -> DataFrame:
    """Payment commands that post nothing, with the first reason that applies."""
    known = t.bookings.select(F.col("id").alias("entity_id"), F.lit(True).alias("_known")).distinct()
    reason = (F.when(F.col("b").isNull(), "bad_body").when(F.col("_known").isNull(), "unknown_booking")
              .when(~_nonzero(B.number("amount")), "missing_amount").when(~B.non_empty("method"), "missing_method"))
    return (commands(t.request_log, "payment").join(known, "entity_id", "left")
            .select("seq", "ts", "entity_id", reason.alias("reject_reason")).filter(F.col("reject_reason").isNotNull()))


def post_refunds(t: Tables) -> DataFrame:
    ok, amount = refund_fields()
    cmds = booking_commands(t, "refund").filter(ok)
    return cmds.select("seq", "booking_id", F.col("bk_guest_id").alias("guest_id"), amount.alias("amount"),
                       F.lit("refund").alias("method"), F.lit("refund").alias("type"),
                       B.text("reason").alias("notes"), F.col("staff_id").alias("processed_by"),
                       F.col("ts").alias("created_at"))


def ordered_notes(parts: Column, order: Column) -> Column:
    """Aggregate: concatenation of ``parts`` in ``order`` (used inside ``agg``)."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), parts.alias("p")))),
                                    lambda x: x["p"]), "")


def apply_discounts(t: Tables) -> DataFrame:
    ok, amount = discount_fields()
    cmds = booking_commands(t, "discount").filter(ok)
    reason = F.when(F.length(B.text("reason")) > 0, B.text("reason")).otherwise(F.lit("Discount applied"))
    agg = cmds.groupBy("booking_id", "bk_discount", "bk_total", "bk_notes").agg(
        F.sum(amount).alias("_d"), ordered_notes(F.concat(F.lit(" | Discount: "), reason), F.col("seq")).alias("_n"))
    return agg.select(
        "booking_id",
        (F.coalesce("bk_discount", F.lit(0)) + F.col("_d")).cast("decimal(12,2)").alias("discount_amount"),
        (F.col("bk_total") - F.col("_d")).cast("decimal(12,2)").alias("total_amount"),
        F.concat(F.coalesce("bk_notes", F.lit("")), F.col("_n")).alias("internal_notes"))


def post_extra_charges(t: Tables) -> DataFrame:
    ok, amount, qty = charge_fields()
    cmds = booking_commands(t, "extra_charge").filter(ok)
    return cmds.select("seq", "booking_id", B.text("description").alias("description"), amount.alias("amount"),
                       qty.alias("quantity"), (amount * qty).cast("decimal(20,2)").alias("line_value"),
                       F.col("staff_id").alias("added_by"), F.col("ts").alias("created_at"))


def charge_totals(t: Tables) -> DataFrame:
    """Per booking: sum of amount x quantity over its charge lines (NULL quantity is 1)."""
    return t.extra_charges.groupBy("booking_id").agg(
        F.sum(F.col("amount") * F.coalesce("quantity", F.lit(1))).cast("decimal(20,2)").alias("extras"))


def invoice_columns(extras: Column, room_cost: Column, tax: Column, total: Column, paid: Column,
                    paid_type: str = "decimal(10,2)") -> list[Column]:
    extras = F.coalesce(extras, F.lit(0)).cast("decimal(20,2)")
    total_ = (total + extras).cast("decimal(20,2)")
    paid_ = F.coalesce(paid, F.lit(0)).cast(paid_type)
    return [extras.alias("extras"), (room_cost + extras).cast("decimal(20,2)").alias("subtotal"),
            F.coalesce(tax, F.lit(0)).cast("decimal(10,2)").alias("tax_amount"),
            F.lit(0).cast("decimal(10,2)").alias("discount_amount"), total_.alias("total"),
            paid_.alias("paid"), F.when(paid_ >= total_, "paid").otherwise("partial").alias("status")]


def build_invoices(t: Tables, *details: str) -> DataFrame:
    """One invoice per checked-out booking, with the booking's columns ``details`` at the end."""
    b = t.bookings.filter(F.col("status") == "checked_out").withColumnRenamed("id", "booking_id")
    j = b.join(charge_totals(t), "booking_id", "left")
    return j.select("booking_id", "guest_id", *invoice_columns(
        F.col("extras"), F.col("total_room_cost"), F.col("tax_amount"), F.col("total_amount"),
        F.col("amount_paid").cast("decimal(10,2)")), *details)


def debtor_ageing(t: Tables, as_of="2024-06-30") -> DataFrame:
    """What each guest still owes after check-out, split by the days since.

    An overpaid stay doesn't lower the debt of another.
    """
    debts = build_invoices(t, "check_out_date").withColumns({
        "debt": F.col("total") - F.col("paid"), "age": F.datediff(F.lit(as_of).cast("date"), "check_out_date")}).filter("debt > 0")

    def owed(name: str, holds: Column = F.lit(True)) -> Column:
        return F.coalesce(F.sum(F.when(holds, F.col("debt"))), F.lit(0)).cast("decimal(20,2)").alias(name)

    age = F.col("age")
    return debts.groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("invoices"), owed("owed"), owed("owed_to_30", age <= 30), owed("owed_31_to_60", age.between(31, 60)),
        owed("owed_61_to_90", age.between(61, 90)), owed("owed_over_90", age > 90), F.min("check_out_date").alias("oldest_check_out"))


def ledger_reconciliation(t: Tables) -> DataFrame:
    """Bookings whose running paid and charge totals disagree with their ledger lines."""
    ledger = t.payments_once.groupBy("booking_id").agg(F.sum("amount").alias("ledger_sum"))
    charges = charge_totals(t).withColumnRenamed("extras", "charge_sum")
    b = t.bookings.select(F.col("id").alias("booking_id"), "amount_paid", "extra_charges")
    j = b.join(ledger, "booking_id", "left").join(charges, "booking_id", "left")
    ledger_sum = F.coalesce("ledger_sum", F.lit(0)).cast("decimal(20,2)")
    charge_sum = F.coalesce("charge_sum", F.lit(0)).cast("decimal(20,2)")
    paid_gap = (F.coalesce("amount_paid", F.lit(0)) - ledger_sum).cast("decimal(21,2)")
    charge_gap = (F.coalesce("extra_charges", F.lit(0)) - charge_sum).cast("decimal(21,2)")
    return j.select("booking_id", "amount_paid", ledger_sum.alias("ledger_sum"), paid_gap.alias("paid_gap"),
                    "extra_charges", charge_sum.alias("charge_sum"), charge_gap.alias("charge_gap")) \
        .filter((F.col("paid_gap") != 0) | (F.col("charge_gap") != 0))


# Reference SQL (DuckDB, over views named after the tables) ----------------------------

BUILD_INVOICES_SQL = """
WITH x AS (SELECT booking_id, SUM(amount * COALESCE(quantity, 1)) AS extras FROM extra_charges GROUP BY 1)
SELECT b.id AS booking_id, b.guest_id,
       CAST(COALESCE(x.extras, 0) AS DECIMAL(20,2)) AS extras,
       CAST(b.total_room_cost + COALESCE(x.extras, 0) AS DECIMAL(20,2)) AS subtotal,
       CAST(COALESCE(b.tax_amount, 0) AS DECIMAL(10,2)) AS tax_amount,
       CAST(0 AS DECIMAL(10,2)) AS discount_amount,
       CAST(b.total_amount + COALESCE(x.extras, 0) AS DECIMAL(20,2)) AS total,
       CAST(COALESCE(b.amount_paid, 0) AS DECIMAL(10,2)) AS paid,
       CASE WHEN COALESCE(b.amount_paid, 0) >= b.total_amount + COALESCE(x.extras, 0) THEN 'paid' ELSE 'partial' END
           AS status
FROM bookings b LEFT JOIN x ON x.booking_id = b.id
WHERE b.status = 'checked_out'
"""

DEBTOR_AGEING_SQL = """
WITH x AS (SELECT booking_id, SUM(amount * COALESCE(quantity, 1)) AS extras FROM extra_charges GROUP BY 1),
     d AS (SELECT b.guest_id, b.check_out_date, date_diff('day', b.check_out_date, DATE '2024-06-30') AS age,
                  b.total_amount + COALESCE(x.extras, 0) - COALESCE(b.amount_paid, 0) AS debt
           FROM bookings b LEFT JOIN x ON x.booking_id = b.id WHERE b.status = 'checked_out')
SELECT guest_id, COUNT(*) AS invoices, CAST(SUM(debt) AS DECIMAL(20,2)) AS owed,
       CAST(COALESCE(SUM(debt) FILTER (WHERE age <= 30), 0) AS DECIMAL(20,2)) AS owed_to_30,
       CAST(COALESCE(SUM(debt) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(20,2)) AS owed_31_to_60,
       CAST(COALESCE(SUM(debt) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(20,2)) AS owed_61_to_90,
       CAST(COALESCE(SUM(debt) FILTER (WHERE age > 90), 0) AS DECIMAL(20,2)) AS owed_over_90,
       MIN(check_out_date) AS oldest_check_out
FROM d WHERE debt > 0 GROUP BY guest_id
"""

LEDGER_RECONCILIATION_SQL = """
WITH l AS (SELECT booking_id, SUM(amount) AS s FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
     c AS (SELECT booking_id, SUM(amount * COALESCE(quantity, 1)) AS s FROM extra_charges GROUP BY 1),
     j AS (SELECT b.id AS booking_id, b.amount_paid,
                  CAST(COALESCE(l.s, 0) AS DECIMAL(20,2)) AS ledger_sum,
                  CAST(COALESCE(b.amount_paid, 0) - COALESCE(l.s, 0) AS DECIMAL(21,2)) AS paid_gap,
                  b.extra_charges,
                  CAST(COALESCE(c.s, 0) AS DECIMAL(20,2)) AS charge_sum,
                  CAST(COALESCE(b.extra_charges, 0) - COALESCE(c.s, 0) AS DECIMAL(21,2)) AS charge_gap
           FROM bookings b LEFT JOIN l ON l.booking_id = b.id LEFT JOIN c ON c.booking_id = b.id)
SELECT * FROM j WHERE paid_gap <> 0 OR charge_gap <> 0
"""
