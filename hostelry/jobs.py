"""Runnable jobs: each takes a Spark session and a snapshot folder.

A job opens the snapshot's tables and the request log below ``root`` and
returns a lazy DataFrame with the documented columns.  Parameters a user
would pass (dates, search text, page) are keyword arguments with the
defaults of the standard reports; the export ends 2024-06-30, which is the
default ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostelry.plans import (analytics, availability, billing, bookings, governance, history, intake, listings, operations,
                            outlook, persons, postings, reports, rollover, rooming)
from hostelry.session import scratch_path
from hostelry.sources import quality
from hostelry.sources.snapshot import Tables

AS_OF = "2024-06-30"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _out(spark: SparkSession, job: str, out_root: str | None) -> postings.Output:
    """Where a job writes its tables: a new folder, by default below the checkpoint folder."""
    return postings.Output(out_root or scratch_path(spark, job))


# Availability, pricing and admission ---------------------------------------

def validate_stay_requests(spark: SparkSession, root: str) -> DataFrame:
    return availability.validate_stay_requests(_t(spark, root))


def sellable_capacity(spark: SparkSession, root: str) -> DataFrame:
    return availability.sellable_capacity(_t(spark, root))


def booked_rooms(spark: SparkSession, root: str) -> DataFrame:
    return availability.booked_rooms(_t(spark, root))


def effective_price(spark: SparkSession, root: str) -> DataFrame:
    return availability.effective_price(_t(spark, root))


def search_availability(spark: SparkSession, root: str) -> DataFrame:
    return availability.search_availability(_t(spark, root))


def turned_away_demand(spark: SparkSession, root: str) -> DataFrame:
    return availability.turned_away_demand(_t(spark, root))


def quote_stays(spark: SparkSession, root: str) -> DataFrame:
    return availability.quote_stays(_t(spark, root))


def admit_requests(spark: SparkSession, root: str) -> DataFrame:
    return availability.admit_requests(_t(spark, root))


# Reports -------------------------------------------------------------------

MONTH_START = "2023-01-01"
EXPORT_END = "2024-06-30"
BOOKING_END = "2024-12-31"


def occupancy_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.occupancy_rate(_t(spark, root))


def revenue_kpis(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.revenue_kpis(_t(spark, root), as_of)


def movement_counts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.movement_counts(_t(spark, root), as_of)


def room_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.room_status_counts(_t(spark, root))


def lost_found_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.lost_found_status_counts(_t(spark, root))


def open_work_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_work_counts(_t(spark, root))


def receivables(spark: SparkSession, root: str) -> DataFrame:
    return reports.receivables(_t(spark, root))


def dashboard(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.dashboard(_t(spark, root), as_of)


def revenue_daily(spark: SparkSession, root: str, start=MONTH_START, end=EXPORT_END) -> DataFrame:
    return reports.revenue_daily(_t(spark, root), start, end)


def revenue_by_method(spark: SparkSession, root: str, start=MONTH_START, end=EXPORT_END) -> DataFrame:
    return reports.revenue_by_method(_t(spark, root), start, end)


def revenue_totals(spark: SparkSession, root: str, start=MONTH_START, end=EXPORT_END) -> DataFrame:
    return reports.revenue_totals(_t(spark, root), start, end)


def occupancy_daily(spark: SparkSession, root: str, start=MONTH_START, end=BOOKING_END) -> DataFrame:
    return reports.occupancy_daily(_t(spark, root), start, end)


def occupancy_by_room_type(spark: SparkSession, root: str, start=MONTH_START, end=BOOKING_END) -> DataFrame:
    return reports.occupancy_by_room_type(_t(spark, root), start, end)


def occupancy_summary(spark: SparkSession, root: str, start=MONTH_START, end=BOOKING_END) -> DataFrame:
    return reports.occupancy_summary(_t(spark, root), start, end)


def payments_report(spark: SparkSession, root: str, start=MONTH_START, end=EXPORT_END) -> DataFrame:
    return reports.payments_report(_t(spark, root), start, end)


def lost_found_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.lost_found_report(_t(spark, root))


def housekeeping_performance(spark: SparkSession, root: str, start="2024-01-01", end=EXPORT_END) -> DataFrame:
    return reports.housekeeping_performance(_t(spark, root), start, end)


# Lists, searches and queues ------------------------------------------------

def list_bookings(spark: SparkSession, root: str, status=None, search="KA") -> DataFrame:
    return listings.list_bookings(_t(spark, root), status=status, search=search)


def paginate_bookings(spark: SparkSession, root: str, page=3, limit=500) -> DataFrame:
    return listings.paginate_bookings(_t(spark, root), page, limit)


def arrivals(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return listings.arrivals(_t(spark, root), as_of)


def departures(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return listings.departures(_t(spark, root), as_of)


def overdue_arrivals(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return listings.overdue_arrivals(_t(spark, root), as_of)


def booking_calendar(spark: SparkSession, root: str, start="2024-06-01", end="2024-07-31") -> DataFrame:
    return listings.booking_calendar(_t(spark, root), start, end)


def booking_folios(spark: SparkSession, root: str, booking_id=None) -> DataFrame:
    return listings.booking_folios(_t(spark, root), booking_id)


def bookings_by_ref(spark: SparkSession, root: str) -> DataFrame:
    return listings.bookings_by_ref(_t(spark, root))


def search_guests(spark: SparkSession, root: str, search="ma", vip_only=False) -> DataFrame:
    return listings.search_guests(_t(spark, root), search, vip_only)


def guest_history(spark: SparkSession, root: str, guest_id=None) -> DataFrame:
    return listings.guest_history(_t(spark, root), guest_id=guest_id)


def list_payments(spark: SparkSession, root: str, start=MONTH_START, end=EXPORT_END, method=None,
                  type_=None, booking_id=None) -> DataFrame:
    return listings.list_payments(_t(spark, root), start, end, method, type_, booking_id)


def list_rooms(spark: SparkSession, root: str) -> DataFrame:
    return listings.list_rooms(_t(spark, root))


def room_type_catalog(spark: SparkSession, root: str, slug=None) -> DataFrame:
    return listings.room_type_catalog(_t(spark, root), slug=slug)


def add_room_images(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.add_room_images(_t(spark, root), _out(spark, "add-room-images", out_root))


def list_pricing_rules(spark: SparkSession, root: str) -> DataFrame:
    return listings.list_pricing_rules(_t(spark, root))


def housekeeping_queue(spark: SparkSession, root: str) -> DataFrame:
    return listings.housekeeping_queue(_t(spark, root))


def room_cleaning_overview(spark: SparkSession, root: str) -> DataFrame:
    return listings.room_cleaning_overview(_t(spark, root))


def maintenance_queue(spark: SparkSession, root: str) -> DataFrame:
    return listings.maintenance_queue(_t(spark, root))


def search_lost_found(spark: SparkSession, root: str, search="PHONE") -> DataFrame:
    return listings.search_lost_found(_t(spark, root), search)


def list_staff(spark: SparkSession, root: str, search="a") -> DataFrame:
    return listings.list_staff(_t(spark, root), search=search)


def contact_inbox(spark: SparkSession, root: str) -> DataFrame:
    return listings.contact_inbox(_t(spark, root))


# Billing -------------------------------------------------------------------

def post_payments(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.post_payments(_t(spark, root), _out(spark, "post-payments", out_root))


def post_refunds(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.post_refunds(_t(spark, root), _out(spark, "post-refunds", out_root))


def apply_discounts(spark: SparkSession, root: str) -> DataFrame:
    return billing.apply_discounts(_t(spark, root))


def post_extra_charges(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.post_extra_charges(_t(spark, root), _out(spark, "post-extra-charges", out_root))


def build_invoices(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.build_invoices(_t(spark, root), _out(spark, "build-invoices", out_root))


def debtor_ageing(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return billing.debtor_ageing(_t(spark, root), as_of)


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return billing.ledger_reconciliation(_t(spark, root))


# Booking workflows -----------------------------------------------------------

def cancel_bookings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.cancel_bookings(_t(spark, root), _out(spark, "cancel-bookings", out_root))


def guest_cancellations(spark: SparkSession, root: str) -> DataFrame:
    return bookings.guest_cancellations(_t(spark, root))


def mark_no_shows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.mark_no_shows(_t(spark, root), _out(spark, "mark-no-shows", out_root))


def check_in_guests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.check_in_guests(_t(spark, root), _out(spark, "check-in-guests", out_root))


def checkout_billing(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.checkout_billing(_t(spark, root), _out(spark, "checkout-billing", out_root))


def upgrade_rooms(spark: SparkSession, root: str) -> DataFrame:
    return bookings.upgrade_rooms(_t(spark, root))


def apply_booking_edits(spark: SparkSession, root: str) -> DataFrame:
    return bookings.apply_booking_edits(_t(spark, root))


def replay_booking_commands(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.replay_booking_commands(_t(spark, root), _out(spark, "replay-booking-commands", out_root))


def booking_versions(spark: SparkSession, root: str) -> DataFrame:
    return history.booking_versions(_t(spark, root))


def next_snapshot(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply the whole log to every exported table and write the next snapshot below ``out_root``."""
    return rollover.next_snapshot(_t(spark, root), _out(spark, "next-snapshot", out_root))


def latest_invoices(spark: SparkSession, root: str) -> DataFrame:
    return bookings.latest_invoices(_t(spark, root))


# Intake --------------------------------------------------------------------

def resolve_guests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.resolve_guests(_t(spark, root), _out(spark, "resolve-guests", out_root))


def web_booking_intake(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.web_booking_intake(_t(spark, root), _out(spark, "web-booking-intake", out_root))


def desk_booking_intake(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.desk_booking_intake(_t(spark, root), _out(spark, "desk-booking-intake", out_root))


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    return intake.assign_keys(_t(spark, root))


def append_guests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.append_guests(_t(spark, root), _out(spark, "append-guests", out_root))


def merge_guests(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return persons.merge_guests(_t(spark, root), _out(spark, "merge-guests", out_root))


def apply_guest_patches(spark: SparkSession, root: str) -> DataFrame:
    return intake.apply_guest_patches(_t(spark, root))


# Rooms, housekeeping, maintenance, lost and found -----------------------------

def room_status_board(spark: SparkSession, root: str) -> DataFrame:
    return operations.room_status_board(_t(spark, root))


def replay_housekeeping(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.replay_housekeeping(_t(spark, root), _out(spark, "replay-housekeeping", out_root))


def replay_maintenance(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.replay_maintenance(_t(spark, root), _out(spark, "replay-maintenance", out_root))


def replay_lost_found(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.replay_lost_found(_t(spark, root), _out(spark, "replay-lost-found", out_root))


def cleaning_plan(spark: SparkSession, root: str, from_day="2024-07-01") -> DataFrame:
    return operations.cleaning_plan(_t(spark, root), from_day)


def staff_open_work(spark: SparkSession, root: str) -> DataFrame:
    return operations.staff_open_work(_t(spark, root))


# Governance and settings ---------------------------------------------------------

def audit_trail(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.audit_trail(_t(spark, root), _out(spark, "audit-trail", out_root))


def activity_log(spark: SparkSession, root: str, staff_id=None) -> DataFrame:
    return governance.activity_log(_t(spark, root), staff_id)


def authorize_commands(spark: SparkSession, root: str) -> DataFrame:
    return governance.authorize_commands(_t(spark, root))


def update_roster(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.update_roster(_t(spark, root), _out(spark, "update-roster", out_root))


def upsert_settings(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.upsert_settings(_t(spark, root), _out(spark, "upsert-settings", out_root))


def settings_map(spark: SparkSession, root: str) -> DataFrame:
    return governance.settings_map(_t(spark, root), public=True)


def seed_missing_rows(spark: SparkSession, root: str) -> DataFrame:
    return governance.seed_missing_rows(_t(spark, root))


def list_amenities(spark: SparkSession, root: str) -> DataFrame:
    return governance.list_amenities(_t(spark, root))


def list_gallery(spark: SparkSession, root: str) -> DataFrame:
    return governance.list_gallery(_t(spark, root))


def delete_pricing_rules(spark: SparkSession, root: str) -> DataFrame:
    return governance.delete_pricing_rules(_t(spark, root))


# Rooming -----------------------------------------------------------------------------

def assign_rooms(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return postings.assign_rooms(_t(spark, root), _out(spark, "assign-rooms", out_root))


def double_booked_rooms(spark: SparkSession, root: str) -> DataFrame:
    return rooming.double_booked_rooms(_t(spark, root))


def overbooking_exposure(spark: SparkSession, root: str) -> DataFrame:
    return rooming.overbooking_exposure(_t(spark, root))


def lost_item_owners(spark: SparkSession, root: str) -> DataFrame:
    return rooming.lost_item_owners(_t(spark, root))


# Outlook -----------------------------------------------------------------------------

def booking_pace(spark: SparkSession, root: str, start="2023-01-31", end="2024-06-30") -> DataFrame:
    return outlook.booking_pace(_t(spark, root), start, end)


def room_revenue_by_source(spark: SparkSession, root: str) -> DataFrame:
    return outlook.room_revenue_by_source(_t(spark, root))


def occupancy_forecast(spark: SparkSession, root: str, as_of="2024-01-01", end="2024-12-31") -> DataFrame:
    return outlook.occupancy_forecast(_t(spark, root), as_of, end)


# Analytics -------------------------------------------------------------------------

def nightly_occupancy(spark: SparkSession, root: str, start=MONTH_START, end=EXPORT_END) -> DataFrame:
    return analytics.nightly_occupancy(_t(spark, root), start, end)


def availability_calendar(spark: SparkSession, root: str, start="2024-07-01", end="2024-09-28") -> DataFrame:
    return analytics.availability_calendar(_t(spark, root), start, end)


def price_calendar(spark: SparkSession, root: str, start="2024-07-01", end="2024-12-31") -> DataFrame:
    return analytics.price_calendar(_t(spark, root), start, end)


def guest_value(spark: SparkSession, root: str) -> DataFrame:
    return analytics.guest_value(_t(spark, root))


def guest_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.guest_identity_clusters(_t(spark, root))


def distinct_guests_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.distinct_guests_monthly(_t(spark, root))


def no_show_risk(spark: SparkSession, root: str) -> DataFrame:
    return analytics.no_show_risk(_t(spark, root))


# Snapshots, validation and exports ---------------------------------------------------

def load_snapshot(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return quality.load_snapshot(Tables(spark, root, declared=True), out_root or scratch_path(spark, "snapshot"))


def validate_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return quality.quarantine(_t(spark, root), out_root or scratch_path(spark, "validated"))


def export_month_partitions(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return quality.export_month_partitions(_t(spark, root), out_root or scratch_path(spark, "export"))


def catalogue_image_files(spark: SparkSession, root: str, files_root: str | None = None) -> DataFrame:
    return quality.catalogue_image_files(_t(spark, root), files_root)


# Streams -------------------------------------------------------------------------------
#
# Each stream job reads its source as a stream until it is drained, keeps its
# checkpoint and per-batch output in a fresh folder under the session's
# checkpoint root, and returns the final view.

def stream_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    from hostelry.streaming import live
    base = scratch_path(spark, "revenue-stream")
    return live.stream_revenue_daily(spark, f"{root}/payments.parquet", f"{base}/out", f"{base}/checkpoint")


def stream_booking_state(spark: SparkSession, root: str) -> DataFrame:
    from hostelry.streaming import live
    base = scratch_path(spark, "booking-stream")
    return live.stream_booking_state(spark, root, f"{root}/request_log.parquet", f"{base}/state",
                                     f"{base}/checkpoint")


def stream_room_board(spark: SparkSession, root: str) -> DataFrame:
    from hostelry.streaming import live
    base = scratch_path(spark, "room-stream")
    return live.stream_room_board(spark, root, f"{root}/request_log.parquet", f"{base}/state", f"{base}/checkpoint")


def stream_availability(spark: SparkSession, root: str, start="2024-07-01", end="2024-09-28") -> DataFrame:
    from hostelry.streaming import live
    base = scratch_path(spark, "availability-stream")
    return live.stream_availability(spark, root, f"{root}/request_log.parquet", f"{base}/state", f"{base}/checkpoint", start, end)
