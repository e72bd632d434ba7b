"""Availability, pricing and admission of stay requests.

Every search or booking request in the log is answered against the snapshot
at once: one plan for all requests instead of one lookup per request.

* ``stay_requests`` parses and checks dates and required fields.
* ``sellable_capacity`` counts sellable rooms per type.
* ``overlap_counts`` counts overlapping bookings and their rooms per distinct
  date window and type, from counts per date.
* ``prices_on`` prices each (check-in day, type) from the pricing rules; a
  request then looks its price up by its check-in day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostelry.functions import body as B
from hostelry.operators import interval
from hostelry.sources.request_log import commands
from hostelry.sources.seeds import DEFAULT_TAX_RATE
from hostelry.sources.snapshot import Tables

BOOKING_OPS = ["web_booking", "desk_booking"]
# Bookings that hold a room against new sales.
HOLDING = ["confirmed", "checked_in"]


def _missing(key: str):
    return ~B.non_empty(key)


def stay_requests(t: Tables) -> DataFrame:
    """Checked dates of every search and booking request.

    One row per distinct ``seq`` with op search, web_booking or desk_booking:
    ``check_in`` / ``check_out`` (NULL unless a strict calendar date),
    ``nights`` and the first ``reject_reason`` that applies (NULL when valid).
    Searches must not start before the request's own UTC day; bookings may.
    The parsed body ``b`` and ``ts`` are kept for later steps.
    """
    cmds = commands(t.request_log, ["search", *BOOKING_OPS])
    is_search = F.col("op") == "search"
    in_key = F.when(is_search, F.lit("check_in")).otherwise(F.lit("check_in_date"))
    out_key = F.when(is_search, F.lit("check_out")).otherwise(F.lit("check_out_date"))
    raw_in = F.try_element_at("b", in_key)
    raw_out = F.try_element_at("b", out_key)

    def strict_date(v):
        return F.when(v.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).cast("date"))

    def blank(v):
        return v.isNull() | (F.length(F.trim(v)) == 0)

    ci, co = strict_date(raw_in), strict_date(raw_out)
    df = cmds.select("seq", "ts", "op", "staff_id", "b",
                     ci.alias("check_in"), co.alias("check_out"),
                     blank(raw_in).alias("_blank_in"), blank(raw_out).alias("_blank_out"))
    nights = F.datediff("check_out", "check_in")
    bad_dates = F.col("check_in").isNull() | F.col("check_out").isNull()
    names_missing = _missing("first_name") | _missing("last_name")
    booking_missing = (_missing("room_type_id") | F.col("_blank_in") | F.col("_blank_out")
                       | F.when(F.col("op") == "desk_booking", names_missing & ~B.given("guest_id"))
                       .otherwise(names_missing))
    reason = (F.when(F.col("b").isNull(), "bad_body")
              .when(is_search & (F.col("_blank_in") | F.col("_blank_out")), "missing_dates")
              .when(is_search & bad_dates, "bad_dates")
              .when(is_search & (F.col("check_out") <= F.col("check_in")), "bad_range")
              .when(is_search & (F.col("check_in") < F.to_date("ts")), "past_check_in")
              .when(~is_search & booking_missing, "missing_fields")
              .when(~is_search & bad_dates, "bad_dates")
              .when(~is_search & (nights < 1), "bad_range"))
    return df.select("seq", "ts", "op", "staff_id", "b", "check_in", "check_out",
                     nights.cast("int").alias("nights"), reason.alias("reject_reason"))


def validate_stay_requests(t: Tables) -> DataFrame:
    return stay_requests(t).select("seq", "op", "check_in", "check_out", "nights", "reject_reason")


def valid_searches(t: Tables) -> DataFrame:
    return stay_requests(t).filter((F.col("op") == "search") & F.col("reject_reason").isNull())


def sellable_capacity(t: Tables) -> DataFrame:
    """Per room type (inactive types included): active rooms not out of order."""
    sellable = (t.rooms.filter((F.col("is_active") == F.lit(True)) & (F.col("status") != "out_of_order"))
                .groupBy("room_type_id").agg(F.count(F.lit(1)).alias("capacity")))
    return (t.room_types.select(F.col("id").alias("room_type_id"))
            .join(sellable, "room_type_id", "left")
            .select("room_type_id", F.coalesce("capacity", F.lit(0)).cast("bigint").alias("capacity")))


def overlap_counts(t: Tables, windows: DataFrame) -> DataFrame:
    """Per distinct (w_start, w_end) window and room type: overlapping holding bookings.

    Counts bookings with status confirmed or checked_in and a room that
    overlap the window half-open; ``booked_rooms`` counts distinct rooms,
    ``booked_rows`` booking rows.
    """
    stays = (t.bookings
             .filter(F.col("status").isin(HOLDING) & F.col("room_id").isNotNull())
             .select(F.col("room_type_id").alias("group"), F.col("room_id").alias("item"),
                     F.col("check_in_date").alias("s_start"), F.col("check_out_date").alias("s_end")))
    counts = interval.overlap_counts(stays, windows, t.room_types.select(F.col("id").alias("group")))
    return counts.withColumnsRenamed({"group": "room_type_id", "items": "booked_rooms", "stays": "booked_rows"})


def booked_rooms(t: Tables) -> DataFrame:
    req = valid_searches(t).select("seq", F.col("check_in").alias("w_start"), F.col("check_out").alias("w_end"))
    counts = overlap_counts(t, req)
    types = t.room_types.select(F.col("id").alias("room_type_id"))
    return (req.crossJoin(types)
            .join(counts, ["w_start", "w_end", "room_type_id"], "left")
            .select("seq", "room_type_id",
                    F.coalesce("booked_rooms", F.lit(0)).cast("bigint").alias("booked_rooms"),
                    F.coalesce("booked_rows", F.lit(0)).cast("bigint").alias("booked_rows")))


def rules_per_type(t: Tables) -> DataFrame:
    """Active pricing rules, one row per (rule, room type) it covers.

    A rule without a room type covers every type; it is expanded here so the
    later lookups are equi-joins on the type.
    """
    rules = t.pricing_rules.filter(F.col("is_active") == F.lit(True)).select(
        F.col("id").alias("rule_id"), "room_type_id", "price_override", "price_modifier_pct",
        "start_date", "end_date")
    types = t.room_types.select(F.col("id").alias("type_id"))
    typed = rules.filter(F.col("room_type_id").isNotNull())
    wildcard = rules.filter(F.col("room_type_id").isNull()).drop("room_type_id").crossJoin(types) \
        .withColumnRenamed("type_id", "room_type_id")
    return typed.unionByName(wildcard)


def prices_on(t: Tables, days: DataFrame) -> DataFrame:
    """Nightly price per (day, room type) with the day as check-in.

    The largest override among applicable rules wins (0.00 is a free stay);
    otherwise the base price is multiplied by (1 + pct/100) of every
    applicable modifier in rule-id order, in exact decimals, and rounded
    half-up to cents once.  ``rules_applied`` counts applicable rules.
    ``days`` holds one column ``day``; it is reduced to distinct values.
    """
    d = days.select("day").distinct()
    rules = rules_per_type(t)
    holds = ((F.col("start_date").isNull() | (F.col("start_date") <= F.col("day")))
             & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("day"))))
    hits = d.join(rules, holds)
    factor = (F.lit(1) + F.col("price_modifier_pct") / F.lit(100)).cast("decimal(8,4)")
    agg = hits.groupBy("day", "room_type_id").agg(
        F.max("price_override").alias("override"),
        F.array_sort(F.collect_list(F.when(F.col("price_modifier_pct").isNotNull(),
                                           F.struct(F.col("rule_id"), factor.alias("f"))))).alias("factors"),
        F.count(F.lit(1)).alias("rules_applied"))
    types = t.room_types.select(F.col("id").alias("room_type_id"), "base_price")
    base = F.col("base_price").cast("decimal(32,22)")
    product = F.when(F.col("factors").isNull(), base).otherwise(
        F.aggregate("factors", base, lambda acc, x: (acc * x["f"]).cast("decimal(32,22)")))
    price = F.coalesce(F.col("override"), F.round(product, 2)).cast("decimal(10,2)")
    return (d.crossJoin(types).join(agg, ["day", "room_type_id"], "left")
            .select("day", "room_type_id", price.alias("price_per_night"),
                    F.coalesce("rules_applied", F.lit(0)).cast("bigint").alias("rules_applied")))


def effective_price(t: Tables) -> DataFrame:
    req = valid_searches(t).select("seq", F.col("check_in").alias("day"))
    prices = prices_on(t, req)
    return req.join(prices, "day").select("seq", "room_type_id", "price_per_night")


def _adults():
    return F.coalesce(B.integer("adults"), F.lit(1))


def search_availability(t: Tables, *details: str) -> DataFrame:
    """Answer every valid stay search, one row per eligible room type.

    Eligible types are active with ``max_adults`` at least the party's adults
    (default 1).  Sold-out types stay in the answer.  ``details`` adds
    ``w_start`` or ``w_end``, the dates searched for.
    """
    req = valid_searches(t).select("seq", "nights", _adults().alias("adults"),
                                   F.col("check_in").alias("w_start"), F.col("check_out").alias("w_end"))
    types = t.room_types.filter(F.col("is_active") == F.lit(True)).select(
        F.col("id").alias("room_type_id"), "max_adults", "sort_order", "base_price")
    cand = req.join(types, F.col("max_adults") >= F.col("adults"))
    counts = overlap_counts(t, req)
    prices = prices_on(t, req.select(F.col("w_start").alias("day"))).withColumnRenamed("day", "w_start")
    cap = sellable_capacity(t)
    out = (cand.join(cap, "room_type_id", "left")
           .join(counts, ["w_start", "w_end", "room_type_id"], "left")
           .join(prices.select("w_start", "room_type_id", "price_per_night"), ["w_start", "room_type_id"], "left"))
    total = F.coalesce("capacity", F.lit(0)).cast("bigint")
    booked = F.coalesce("booked_rooms", F.lit(0)).cast("bigint")
    available = F.greatest(total - booked, F.lit(0)).cast("bigint")
    w = Window.partitionBy("seq").orderBy("sort_order", "base_price", "room_type_id")
    return out.select(
        "seq", "room_type_id", F.row_number().over(w).cast("int").alias("position"),
        total.alias("total_rooms"), booked.alias("booked_rooms"), available.alias("available_rooms"),
        (available > 0).alias("is_available"), "nights", "price_per_night",
        (F.col("price_per_night") * F.col("nights")).cast("decimal(20,2)").alias("stay_total"), *details)


def quote(price, nights, tax_rate: str = DEFAULT_TAX_RATE):
    """(cost, tax, total) columns: cost = price x nights, tax rounded half-up."""
    cost = (price * nights).cast("decimal(20,2)")
    tax = F.round(cost * F.lit(tax_rate).cast("decimal(5,4)"), 2).cast("decimal(20,2)")
    return cost, tax, (cost + tax).cast("decimal(21,2)")


def quote_stays(t: Tables, tax_rate: str = DEFAULT_TAX_RATE) -> DataFrame:
    req = valid_searches(t).select("seq", "nights", F.col("check_in").alias("day"))
    prices = prices_on(t, req)
    q = req.join(prices, "day")
    cost, tax, total = quote(F.col("price_per_night"), F.col("nights"), tax_rate)
    return q.select("seq", "room_type_id", cost.alias("cost"), tax.alias("tax"), total.alias("total"))


def admission(t: Tables) -> DataFrame:
    """Valid web booking requests judged against the snapshot.

    Keeps the parsed request columns for intake; ``reject_reason`` is
    unknown_type or sold_out (rows, not distinct rooms, against capacity).
    """
    req = stay_requests(t).filter((F.col("op") == "web_booking") & F.col("reject_reason").isNull()) \
        .drop("reject_reason").withColumn("room_type_id", B.long("room_type_id"))
    active = t.room_types.filter(F.col("is_active") == F.lit(True)).select(
        F.col("id").alias("room_type_id"), F.lit(True).alias("_known"))
    windows = req.select(F.col("check_in").alias("w_start"), F.col("check_out").alias("w_end"))
    counts = overlap_counts(t, windows)
    cap = sellable_capacity(t)
    j = (req.withColumn("w_start", F.col("check_in")).withColumn("w_end", F.col("check_out"))
         .join(active, "room_type_id", "left")
         .join(cap, "room_type_id", "left")
         .join(counts, ["w_start", "w_end", "room_type_id"], "left"))
    reason = (F.when(F.col("_known").isNull(), "unknown_type")
              .when(F.coalesce("booked_rows", F.lit(0)) >= F.coalesce("capacity", F.lit(0)), "sold_out"))
    return j.withColumn("reject_reason", reason).drop("_known", "w_start", "w_end", "booked_rows",
                                                      "booked_rooms", "capacity")


def admit_requests(t: Tables) -> DataFrame:
    return admission(t).select("seq", "room_type_id", F.col("reject_reason").isNull().alias("admitted"),
                               "reject_reason")


def turned_away_demand(t: Tables) -> DataFrame:
    """Per room type and arrival date: searches and web requests, those that met a full house, and the nights and value lost."""
    found = search_availability(t, "w_start").select(
        "room_type_id", F.col("w_start").alias("arrival"), F.lit(1).alias("search"), (~F.col("is_available")).cast("int").alias("full"))
    asked = admission(t).filter("reject_reason IS NULL OR reject_reason <> 'unknown_type'").select(
        "room_type_id", F.col("check_in").alias("arrival"), F.lit(1).alias("request"),
        F.when(F.col("reject_reason") == "sold_out", F.col("nights")).alias("lost"))
    demand = found.unionByName(asked, allowMissingColumns=True).groupBy("room_type_id", "arrival").agg(
        F.count("search").alias("searches"), F.coalesce(F.sum("full"), F.lit(0)).alias("searches_full"),
        F.count("request").alias("requests"), F.count("lost").alias("refused"),
        F.coalesce(F.sum("lost"), F.lit(0)).alias("refused_nights"))
    prices = prices_on(t, asked.filter("lost IS NOT NULL").select(F.col("arrival").alias("day"))).select(
        "room_type_id", F.col("day").alias("arrival"), "price_per_night")
    value = F.coalesce(F.col("refused_nights") * F.col("price_per_night"), F.lit(0)).cast("decimal(20,2)")
    return demand.join(prices, ["room_type_id", "arrival"], "left").select(*demand.columns, value.alias("refused_value"))


# Reference SQL (DuckDB, over views named after the tables) ----------------------------

SELLABLE_CAPACITY_SQL = """
SELECT t.id AS room_type_id, COUNT(r.id) AS capacity
FROM room_types t
LEFT JOIN rooms r ON r.room_type_id = t.id AND r.is_active AND r.status <> 'out_of_order'
GROUP BY t.id
"""
