"""Live views kept from streams of log rows and payments.

Every query reads its source with Structured Streaming, keeps its progress in
a checkpoint folder, and writes each micro-batch's output into a folder named
by ``batch_id``, overwriting it on a retry, so a replayed batch never counts
twice.  A stop and restart resumes from the checkpoint.

* ``stream_revenue_daily``: event-time watermark on ``created_at`` (8 days of
  lateness), de-duplication on ``payment_ref`` within the watermark, daily
  tumbling windows in update mode.
* ``stream_booking_state``: the ordered booking replay applied per micro-batch
  to the bookings it names, from the state left by earlier batches.
* ``stream_room_board``: each micro-batch settles the bookings it names again and
  replaces their room events, so rows may arrive in any order.
* ``stream_availability``: free rooms per type and night, from the same two steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.plans.analytics import availability_calendar
from hostelry.plans.bookings import BOOKING_OPS, replay
from hostelry.plans.history import STAY, desk_stays, last_stays, with_guest_cancels
from hostelry.plans.operations import board_from_events, room_events
from hostelry.session import materialize, prepare
from hostelry.sources.request_log import parse_body
from hostelry.sources.snapshot import Tables

ROOM_OPS = ["room_status", "housekeeping_room_status", "desk_booking", "task_status", "ticket_create",
            "ticket_complete"]


def _stream(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    """Stream a Parquet dataset; a single file is streamed as its folder filtered to that name."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(jvm_path):
        return reader.option("pathGlobFilter", jvm_path.getName()).parquet(jvm_path.getParent().toString())
    return reader.parquet(path)


def _batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All batch outputs under ``folder``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    return spark.read.parquet(folder)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# Revenue -------------------------------------------------------------------------

def stream_revenue_daily(spark: SparkSession, payments_path: str, out: str, checkpoint: str,
                         lateness: str = "8 days", files_per_batch: int | None = None) -> DataFrame:
    prepare(spark)
    schema = spark.read.parquet(payments_path).schema
    src = _stream(spark, payments_path, schema, files_per_batch)
    rows = (src.select("payment_ref", "amount", "created_at").withWatermark("created_at", lateness)
            .dropDuplicatesWithinWatermark(["payment_ref"]))
    agg = rows.groupBy(F.window("created_at", "1 day").alias("w")).agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("refunds"),
        F.count(F.lit(1)).alias("transactions"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.to_date("w.start").alias("day"), "revenue", "refunds", "transactions")
         .write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))

    _run(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return revenue_view(spark, out)


def revenue_view(spark: SparkSession, out: str) -> DataFrame:
    """The latest figures per day across all written micro-batches."""
    df = _batches(spark, out)
    if df is None:
        return spark.createDataFrame([], "day date, revenue decimal(20,2), refunds decimal(20,2), transactions bigint")
    latest = df.groupBy("day").agg(F.max_by(F.struct("revenue", "refunds", "transactions"), "batch_id").alias("_l"))
    return latest.select("day", "_l.revenue", "_l.refunds", "_l.transactions")


# Booking state --------------------------------------------------------------------

STATE_TYPES = {"status": "string", "room_type_id": "bigint", "room_id": "bigint", "is_vip": "boolean",
               **{c: "decimal(12,2)" for c in ("amount_paid", "discount_amount", "total_amount", "extra_charges")}}
STATE_SCHEMA = ", ".join(["booking_id bigint", *(f"{c} {kind}" for c, kind in STATE_TYPES.items()),
                          "applied bigint", "last_seq bigint"])
#: After so many micro-batches their changes are merged, so a batch reads at most this many.
MERGE_EVERY = 10


def _changed_bookings(spark: SparkSession, state_dir: str, before: int, merge: bool = False) -> DataFrame:
    """Bookings that commands reached before the micro-batch ``before``, each with its latest state.

    ``applied`` counts the commands that changed the booking, ``last_seq`` is
    the highest seq it has seen.  A booking that is missing here still has its
    snapshot values; one that is here has these values, nulls included.
    """
    merged = max((before - 1 - merge) // MERGE_EVERY * MERGE_EVERY, 0)
    folders = [f"{state_dir}/changes/{batch}" for batch in range(merged + (merged > 0), before)]
    if merged > 0:
        folders.append(f"{state_dir}/merged/{merged}")
    if not folders:
        return spark.createDataFrame([], STATE_SCHEMA)
    rows = spark.read.schema(STATE_SCHEMA).parquet(*folders)
    values = [c for c in rows.columns if c != "booking_id"]
    return rows.groupBy("booking_id").agg(F.max_by(F.struct(*values), "last_seq").alias("_s")).select("booking_id", "_s.*")


def stream_booking_state(spark: SparkSession, root: str, log_path: str, state_dir: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Bookings as the log's commands leave them, kept micro-batch by micro-batch.

    Each batch settles only the bookings it names, from the state that earlier
    batches left.  ``<state_dir>/outcomes`` gets every command with its outcome;
    a command whose seq is not above the last one seen by its booking is
    refused as stale.
    """
    prepare(spark)
    t = Tables(spark, root)
    src = _stream(spark, log_path, spark.read.parquet(log_path).schema, files_per_batch).filter(F.col("op").isin(BOOKING_OPS))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        try:
            named = batch.select(F.col("entity_id").alias("id")).distinct()
            before = _changed_bookings(spark, state_dir, batch_id).withColumnRenamed("booking_id", "id").join(
                named, "id", "left_semi")
            states = t.settled_bookings.join(named, "id", "left_semi").join(
                before.select("id", F.struct(*STATE_TYPES, "applied", "last_seq").alias("_s")), "id", "left")
            settled = states.select(
                *[F.when(F.col("_s").isNull(), F.col(c)).otherwise(F.col(f"_s.{c}")).cast(STATE_TYPES[c]).alias(c)
                  if c in STATE_TYPES else F.col(c) for c in t.settled_bookings.columns],
                F.coalesce("_s.applied", F.lit(0)).alias("applied"), F.coalesce("_s.last_seq", F.lit(-1)).alias("last_seq"))
            judged = batch.join(settled.select(F.col("id").alias("entity_id"), "last_seq"), "entity_id", "left").withColumn(
                "stale", F.coalesce(F.col("seq") <= F.col("last_seq"), F.lit(False)))
            results = replay(t.override(settled_bookings=settled.drop("applied", "last_seq"),
                                        request_log=judged.filter("NOT stale").select(*batch.columns)))
            _write_changes(settled, results["bookings"], judged, f"{state_dir}/changes/{batch_id}")
            refused = judged.filter("stale").select("seq", "ts", "op", F.col("entity_id").alias("booking_id"),
                                                    F.lit(False).alias("applied"), F.lit("stale").alias("reject_reason"))
            results["outcomes"].select(*refused.columns).unionByName(refused).write.mode("overwrite").parquet(
                f"{state_dir}/outcomes/batch_id={batch_id}")
            if batch_id and batch_id % MERGE_EVERY == 0:
                _changed_bookings(spark, state_dir, batch_id + 1, merge=True).write.mode("overwrite").parquet(
                    f"{state_dir}/merged/{batch_id}")
        finally:
            batch.unpersist()

    _run(src.writeStream.foreachBatch(apply), checkpoint)
    return booking_state_view(spark, state_dir)


def _write_changes(settled: DataFrame, changed: DataFrame, judged: DataFrame, folder: str) -> None:
    """The new state of every known booking that the batch names."""
    seen = judged.groupBy(F.col("entity_id").alias("id")).agg(F.max("seq").alias("_seen"))
    new = changed.select(F.col("booking_id").alias("id"), F.struct(*STATE_TYPES, "applied").alias("_n"))
    rows = settled.join(seen, "id").join(new, "id", "left")
    rows.select(F.col("id").alias("booking_id"),
                *[F.when(F.col("_n").isNull(), F.col(c)).otherwise(F.col(f"_n.{c}")).cast(kind).alias(c)
                  for c, kind in STATE_TYPES.items()],
                (F.col("applied") + F.coalesce("_n.applied", F.lit(0))).cast("bigint").alias("applied"),
                F.greatest("last_seq", "_seen").cast("bigint").alias("last_seq")).write.mode("overwrite").parquet(folder)


def booking_state_view(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every booking that commands changed so far, as they left it."""
    done = _batch_count(spark, f"{state_dir}/changes")
    return _changed_bookings(spark, state_dir, done).filter("applied > 0").drop("last_seq")


def _batch_count(spark: SparkSession, folder: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return 1 + max((int(status.getPath().getName()) for status in fs.listStatus(path)), default=-1) if fs.exists(path) else 0


# Room board -------------------------------------------------------------------------

EVENT_SCHEMA = "room_id bigint, seq bigint, status string, fixed boolean"


def stream_room_board(spark: SparkSession, root: str, log_path: str, state_dir: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """The status of every room, kept up to date whatever the arrival order of the log's rows.

    Whether a check-in or check-out reaches its room depends on the booking's
    commands before it.  So each batch settles the bookings it names again, from
    all their commands received so far, and their new events replace the old
    ones.  Other bookings are left alone.
    """
    prepare(spark)
    t = Tables(spark, root)
    schema = spark.read.parquet(log_path).schema
    src = _stream(spark, log_path, schema, files_per_batch).filter(F.col("op").isin([*ROOM_OPS, *BOOKING_OPS]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        _advance_board(spark, t, state_dir, _receive(spark, f"{state_dir}/received", batch, batch_id), batch_id)

    _run(src.writeStream.foreachBatch(apply), checkpoint)
    return room_board_view(spark, t, state_dir)


def _receive(spark: SparkSession, folder: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Store the rows of a micro-batch that no earlier one had; gives all rows so far, with their ``batch_id``.

    Bodies are parsed here, once, and rows of one op lie together, so each
    later step reads little more than its own.  Signatures are left out: they
    are the longest texts of the log and decide nothing about rooms.
    """
    rows = parse_body(batch.distinct()).drop("body").withColumn("b", F.map_filter("b", lambda key, _: key != "signature_data"))
    schema = f"{rows.schema.toDDL()}, batch_id int"
    if batch_id:
        earlier = spark.read.schema(schema).parquet(folder).filter(F.col("batch_id") < batch_id)
        rows = rows.join(earlier.select("seq"), "seq", "left_anti")
    rows.sortWithinPartitions("op").write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return spark.read.schema(schema).parquet(folder).filter(F.col("batch_id") <= batch_id)


def _with_history(t: Tables, commands: DataFrame, ids: DataFrame) -> Tables:
    """The tables with only the bookings whose ``entity_id`` is among ``ids``, and all their commands."""
    return t.override(request_log=commands.join(ids, "entity_id", "left_semi"),
                      settled_bookings=t.settled_bookings.join(ids.withColumnRenamed("entity_id", "id"), "id", "left_semi"))


def _advance_board(spark: SparkSession, t: Tables, state_dir: str, received: DataFrame, batch_id: int) -> Tables:
    """Write the room events that decide the board after the micro-batch; gives the bookings it names with their commands."""
    new = received.filter(F.col("batch_id") == batch_id)
    is_booking = F.col("op").isin(BOOKING_OPS)
    named = _with_history(t, received.filter(is_booking), new.filter(is_booking).select("entity_id").distinct())
    movable = replay(named)["room_events"]
    fixed = room_events(t.override(request_log=new), movable.limit(0))
    kept = _events(spark, state_dir, batch_id - 1)
    if batch_id:
        kept = kept.join(named.request_log.select("seq"), "seq", "left_anti")
    events = kept.select("room_id", "seq", "status", "fixed").unionByName(movable.withColumn("fixed", F.lit(False))).unionByName(
        fixed.withColumn("fixed", F.lit(True)))
    _deciding(materialize(events, "room-events")).write.mode("overwrite").parquet(f"{state_dir}/events/{batch_id}")
    return named


def _events(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """The events that the micro-batch ``batch_id`` left."""
    if batch_id < 0:
        return spark.createDataFrame([], EVENT_SCHEMA)
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{state_dir}/events/{batch_id}")


def _deciding(events: DataFrame) -> DataFrame:
    """Each room's last fixed event, and the later ones that a late command may still withdraw.

    Nothing before a fixed event can decide the room's status again, so this
    stays about as short as the list of rooms.
    """
    last = events.groupBy("room_id").agg(F.max(F.when(F.col("fixed"), F.col("seq"))).alias("_last"))
    return events.distinct().join(last, "room_id").filter(F.col("seq") >= F.coalesce("_last", "seq")).drop("_last")


def room_board_view(spark: SparkSession, t: Tables, state_dir: str) -> DataFrame:
    """One row per room with the status and seq of its last event, as of the last micro-batch."""
    return board_from_events(t.rooms, _events(spark, state_dir, _batch_count(spark, f"{state_dir}/events") - 1))


# Availability -----------------------------------------------------------------------

def _changed_stays(spark: SparkSession, t: Tables, state_dir: str, received: DataFrame, named: Tables, batch_id: int) -> DataFrame:
    """The stays that the micro-batch changes or adds, as it leaves them.

    ``named`` has the bookings that staff commands of the batch name, as the
    board settled them.  A guest's own cancellation counts for the stay but not
    for the board, so only bookings with one are settled again.
    """
    new = received.filter(F.col("batch_id") == batch_id)
    asked = with_guest_cancels(t.override(request_log=new.filter("op = 'guest_cancel'"))).request_log
    asked.drop("batch_id").write.mode("overwrite").parquet(f"{state_dir}/guest_cancels/batch_id={batch_id}")
    cancels = spark.read.schema(received.schema).parquet(f"{state_dir}/guest_cancels").filter(F.col("batch_id") <= batch_id)
    touched = named.request_log.select("entity_id").unionByName(cancels.filter(F.col("batch_id") == batch_id).select("entity_id"))
    again = materialize(cancels.select("entity_id").distinct().join(touched, "entity_id", "left_semi"), "guest-cancelled")
    commands = received.filter(F.col("op").isin(BOOKING_OPS)).unionByName(cancels)
    return (last_stays(named).join(again.withColumnRenamed("entity_id", "id"), "id", "left_anti")
            .unionByName(last_stays(_with_history(t, commands, again)))
            .unionByName(desk_stays(t.override(request_log=new))))


def stream_availability(spark: SparkSession, root: str, log_path: str, state_dir: str, checkpoint: str, start, end,
                        files_per_batch: int | None = None) -> DataFrame:
    """Free rooms per type and night from ``start`` to ``end``, kept current while the log is read.

    Each micro-batch settles the bookings it names and the rooms it touches,
    then counts the nights of the calendar again.  Only bookings that meet the
    calendar are read for that.
    """
    prepare(spark)
    t = Tables(spark, root)
    src = _stream(spark, log_path, spark.read.parquet(log_path).schema, files_per_batch).filter(
        F.col("op").isin([*ROOM_OPS, *BOOKING_OPS, "guest_cancel"]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        received = _receive(spark, f"{state_dir}/received", batch, batch_id)
        named = _advance_board(spark, t, f"{state_dir}/rooms", received, batch_id)
        changed = _changed_stays(spark, t, state_dir, received, named, batch_id)
        if batch_id:
            before = spark.read.schema(changed.schema).parquet(f"{state_dir}/stays/{batch_id - 1}")
            changed = changed.unionByName(before.join(changed.select("id"), "id", "left_anti"))
        changed.write.mode("overwrite").parquet(f"{state_dir}/stays/{batch_id}")

        changed = spark.read.schema(changed.schema).parquet(f"{state_dir}/stays/{batch_id}")
        stays = t.bookings.select(*STAY).join(changed.select("id"), "id", "left_anti").unionByName(changed)
        board = room_board_view(spark, t, f"{state_dir}/rooms").withColumnRenamed("room_id", "id").select("id", "status")
        rooms = t.rooms.drop("status").join(board, "id")
        availability_calendar(t.override(bookings=stays, rooms=rooms), start, end).write.mode("overwrite").parquet(
            f"{state_dir}/calendar/{batch_id}")

    _run(src.writeStream.foreachBatch(apply), checkpoint)
    done = _batch_count(spark, f"{state_dir}/calendar")
    return spark.read.parquet(f"{state_dir}/calendar/{done - 1}") if done else availability_calendar(t, start, end)
