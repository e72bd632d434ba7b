"""Declared schemas of the back-office tables.

Each table is a list of ``Col`` entries: name, Spark SQL type, whether the
column is required, and the default that fills a missing value.  The
definitions mirror the property-management database the tables are exported
from; ``MONEY`` is ``decimal(10,2)``.  Enum domains are listed in declaration
order, because some reports rank by that order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = "decimal(10,2)"


@dataclass(frozen=True)
class Col:
    name: str
    type: str
    required: bool = False
    default: object = None


def _c(name, typ, required=False, default=None):
    return Col(name, typ, required, default)


TABLES: dict[str, list[Col]] = {
    "staff": [
        _c("id", "bigint", True), _c("uuid", "string", True), _c("full_name", "string", True),
        _c("email", "string", True), _c("role", "string", True), _c("phone", "string"),
        _c("is_active", "boolean", default=True), _c("created_by", "bigint"),
        _c("created_at", "timestamp"), _c("updated_at", "timestamp"), _c("last_login", "timestamp"),
    ],
    "hotel_settings": [
        _c("id", "bigint", True), _c("setting_key", "string", True), _c("setting_value", "string"),
        _c("updated_by", "bigint"), _c("updated_at", "timestamp"),
    ],
    "room_types": [
        _c("id", "bigint", True), _c("name", "string", True), _c("slug", "string", True),
        _c("description", "string"), _c("short_description", "string"),
        _c("max_adults", "int", default=2), _c("max_children", "int", default=1),
        _c("bed_type", "string"), _c("room_size_sqm", "decimal(8,2)"),
        _c("base_price", MONEY, True), _c("weekend_price", MONEY), _c("amenities", "array<string>"),
        _c("is_active", "boolean", default=True), _c("sort_order", "int", default=0),
        _c("created_at", "timestamp"), _c("updated_at", "timestamp"),
    ],
    "room_type_images": [
        _c("id", "bigint", True), _c("room_type_id", "bigint", True), _c("image_path", "string", True),
        _c("caption", "string"), _c("is_primary", "boolean", default=False),
        _c("sort_order", "int", default=0), _c("uploaded_by", "bigint"), _c("created_at", "timestamp"),
    ],
    "rooms": [
        _c("id", "bigint", True), _c("room_number", "string", True), _c("room_type_id", "bigint", True),
        _c("floor", "int"), _c("description", "string"), _c("status", "string", default="available"),
        _c("is_active", "boolean", default=True), _c("notes", "string"),
        _c("created_at", "timestamp"), _c("updated_at", "timestamp"),
    ],
    "pricing_rules": [
        _c("id", "bigint", True), _c("room_type_id", "bigint"), _c("name", "string", True),
        _c("type", "string", True), _c("price_override", MONEY), _c("price_modifier_pct", "decimal(5,2)"),
        _c("start_date", "date"), _c("end_date", "date"), _c("days_of_week", "string"),
        _c("promo_code", "string"), _c("is_active", "boolean", default=True),
        _c("created_by", "bigint"), _c("created_at", "timestamp"),
    ],
    "guests": [
        _c("id", "bigint", True), _c("uuid", "string", True), _c("first_name", "string", True),
        _c("last_name", "string", True), _c("email", "string"), _c("phone", "string"),
        _c("nationality", "string"), _c("id_type", "string"), _c("id_number", "string"),
        _c("date_of_birth", "date"), _c("address", "string"), _c("is_vip", "boolean", default=False),
        _c("vip_notes", "string"), _c("created_at", "timestamp"), _c("updated_at", "timestamp"),
    ],
    "bookings": [
        _c("id", "bigint", True), _c("booking_ref", "string", True), _c("guest_id", "bigint", True),
        _c("room_type_id", "bigint", True), _c("room_id", "bigint"),
        _c("check_in_date", "date", True), _c("check_out_date", "date", True),
        _c("adults", "int", default=1), _c("children", "int", default=0),
        _c("base_price_per_night", MONEY, True), _c("total_room_cost", MONEY, True),
        _c("extra_charges", MONEY, default="0.00"), _c("discount_amount", MONEY, default="0.00"),
        _c("tax_amount", MONEY, default="0.00"), _c("total_amount", MONEY, True),
        _c("amount_paid", MONEY, default="0.00"), _c("status", "string", default="pending"),
        _c("special_requests", "string"), _c("internal_notes", "string"),
        _c("is_vip", "boolean", default=False), _c("source", "string", default="website"),
        _c("created_by", "bigint"), _c("checked_in_by", "bigint"), _c("checked_out_by", "bigint"),
        _c("created_at", "timestamp"), _c("updated_at", "timestamp"), _c("confirmed_at", "timestamp"),
        _c("checked_in_at", "timestamp"), _c("checked_out_at", "timestamp"), _c("cancelled_at", "timestamp"),
    ],
    "signatures": [
        _c("id", "bigint", True), _c("booking_id", "bigint", True), _c("guest_id", "bigint", True),
        _c("signature_data", "string"), _c("signed_at", "timestamp"), _c("signed_by_staff", "bigint"),
    ],
    "payments": [
        _c("id", "bigint", True), _c("payment_ref", "string", True), _c("booking_id", "bigint", True),
        _c("guest_id", "bigint", True), _c("amount", MONEY, True), _c("method", "string", True),
        _c("type", "string", default="full_payment"), _c("status", "string", default="completed"),
        _c("reference_number", "string"), _c("notes", "string"), _c("processed_by", "bigint"),
        _c("created_at", "timestamp"),
    ],
    "extra_charges": [
        _c("id", "bigint", True), _c("booking_id", "bigint", True), _c("description", "string", True),
        _c("amount", MONEY, True), _c("quantity", "int", default=1), _c("added_by", "bigint"),
        _c("created_at", "timestamp"),
    ],
    "invoices": [
        _c("id", "bigint", True), _c("invoice_number", "string", True), _c("booking_id", "bigint", True),
        _c("guest_id", "bigint", True), _c("subtotal", MONEY, True), _c("tax_amount", MONEY, True),
        _c("discount_amount", MONEY, default="0.00"), _c("total_amount", MONEY, True),
        _c("amount_paid", MONEY, default="0.00"), _c("status", "string", default="issued"),
        _c("issued_by", "bigint"), _c("issued_at", "timestamp"), _c("due_date", "date"), _c("notes", "string"),
    ],
    "housekeeping_tasks": [
        _c("id", "bigint", True), _c("room_id", "bigint", True),
        _c("task_type", "string", default="daily_clean"), _c("status", "string", default="pending"),
        _c("assigned_to", "bigint"), _c("priority", "string", default="normal"), _c("notes", "string"),
        _c("issue_photo", "string"), _c("requested_by", "bigint"), _c("started_at", "timestamp"),
        _c("completed_at", "timestamp"), _c("created_at", "timestamp"), _c("updated_at", "timestamp"),
    ],
    "maintenance_requests": [
        _c("id", "bigint", True), _c("room_id", "bigint"), _c("title", "string", True),
        _c("description", "string"), _c("category", "string", default="other"),
        _c("priority", "string", default="normal"), _c("status", "string", default="open"),
        _c("assigned_to", "bigint"), _c("reported_by", "bigint"), _c("repair_notes", "string"),
        _c("repair_photo", "string"), _c("started_at", "timestamp"), _c("completed_at", "timestamp"),
        _c("created_at", "timestamp"), _c("updated_at", "timestamp"),
    ],
    "lost_found": [
        _c("id", "bigint", True), _c("item_ref", "string", True), _c("item_name", "string", True),
        _c("description", "string"), _c("category", "string", default="other"), _c("room_id", "bigint"),
        _c("location_found", "string"), _c("date_found", "date", True),
        _c("condition_status", "string", default="good"), _c("photo", "string"),
        _c("storage_location", "string"), _c("status", "string", default="logged"),
        _c("found_by", "bigint"), _c("linked_guest_id", "bigint"), _c("contact_attempts", "int", default=0),
        _c("last_contact_at", "timestamp"), _c("signature_data", "string"), _c("claimed_at", "timestamp"),
        _c("disposed_at", "timestamp"), _c("notes", "string"), _c("created_at", "timestamp"),
        _c("updated_at", "timestamp"),
    ],
    "audit_logs": [
        _c("id", "bigint", True), _c("staff_id", "bigint"), _c("action", "string", True),
        _c("entity_type", "string"), _c("entity_id", "bigint"), _c("details", "string"),
        _c("ip_address", "string"), _c("created_at", "timestamp"),
    ],
    "gallery": [
        _c("id", "bigint", True), _c("title", "string"), _c("description", "string"),
        _c("image_path", "string", True), _c("category", "string", default="other"),
        _c("is_active", "boolean", default=True), _c("sort_order", "int", default=0),
        _c("uploaded_by", "bigint"), _c("created_at", "timestamp"),
    ],
    "amenities": [
        _c("id", "bigint", True), _c("name", "string", True), _c("description", "string"),
        _c("icon", "string"), _c("category", "string", default="general"),
        _c("is_active", "boolean", default=True), _c("sort_order", "int", default=0),
    ],
    "contact_messages": [
        _c("id", "bigint", True), _c("name", "string", True), _c("email", "string", True),
        _c("phone", "string"), _c("subject", "string"), _c("message", "string", True),
        _c("status", "string", default="new"), _c("replied_by", "bigint"), _c("created_at", "timestamp"),
    ],
    "request_log": [
        _c("seq", "bigint", True), _c("ts", "timestamp", True), _c("op", "string", True),
        _c("entity_id", "bigint"), _c("staff_id", "bigint"), _c("ip_address", "string"),
        _c("body", "string", True),
    ],
}

# The eleven tables of a property export (plus the request log, read separately).
EXPORTED = [
    "room_types", "pricing_rules", "staff", "rooms", "guests", "bookings", "payments",
    "extra_charges", "housekeeping_tasks", "maintenance_requests", "lost_found",
]

# Enum domains, in declaration order.
ENUMS: dict[tuple[str, str], list[str]] = {
    ("staff", "role"): ["manager", "receptionist", "housekeeping", "maintenance"],
    ("rooms", "status"): ["available", "occupied", "dirty", "clean", "inspected", "out_of_order", "maintenance"],
    ("pricing_rules", "type"): ["seasonal", "weekend", "promotion", "special"],
    ("guests", "id_type"): ["passport", "national_id", "drivers_license", "other"],
    ("bookings", "status"): ["pending", "confirmed", "checked_in", "checked_out", "cancelled", "no_show", "archived"],
    ("bookings", "source"): ["website", "walk_in", "phone", "agent", "other"],
    ("payments", "method"): ["cash", "card", "eft", "online", "refund", "other"],
    ("payments", "type"): ["deposit", "full_payment", "partial", "extra_charge", "refund", "discount"],
    ("payments", "status"): ["pending", "completed", "failed", "refunded"],
    ("invoices", "status"): ["draft", "issued", "paid", "partial", "void"],
    ("housekeeping_tasks", "task_type"): ["checkout_clean", "daily_clean", "deep_clean", "inspection", "turndown"],
    ("housekeeping_tasks", "status"): ["pending", "in_progress", "completed", "inspected"],
    ("housekeeping_tasks", "priority"): ["low", "normal", "high", "urgent"],
    ("maintenance_requests", "category"): ["plumbing", "electrical", "hvac", "furniture", "appliance", "structural", "other"],
    ("maintenance_requests", "priority"): ["low", "normal", "high", "urgent"],
    ("maintenance_requests", "status"): ["open", "assigned", "in_progress", "completed", "cancelled"],
    ("lost_found", "category"): ["electronics", "clothing", "jewellery", "documents", "money", "keys", "bags", "other"],
    ("lost_found", "condition_status"): ["good", "damaged", "partial"],
    ("lost_found", "status"): ["logged", "stored", "contacted", "claimed", "returned", "shipped", "unclaimed", "disposed"],
    ("gallery", "category"): ["exterior", "lobby", "restaurant", "pool", "room", "amenities", "events", "other"],
    ("amenities", "category"): ["dining", "recreation", "business", "transport", "wellness", "general"],
    ("contact_messages", "status"): ["new", "read", "replied", "archived"],
}

BOOKING_STATUSES = ENUMS[("bookings", "status")]
ROOM_STATUSES = ENUMS[("rooms", "status")]
TASK_STATUSES = ENUMS[("housekeeping_tasks", "status")]
ID_TYPES = ENUMS[("guests", "id_type")]


def struct_type(table: str) -> T.StructType:
    """The declared Spark schema of a table."""
    return T.StructType.fromDDL(", ".join(f"`{c.name}` {c.type}" for c in TABLES[table]))


def columns(table: str) -> list[str]:
    return [c.name for c in TABLES[table]]
