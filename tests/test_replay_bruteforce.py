"""The set-based booking replay equals a plain sequential fold over the whole log."""

import json
from decimal import ROUND_HALF_UP, Decimal

from hostelry.plans.bookings import BOOKING_OPS, BOOKING_STATUSES, EDITABLE, replay_booking_commands
from hostelry.sources.snapshot import Tables, conform

CENT = Decimal("0.01")


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return Decimal(str(v))
    except Exception:
        return None


def _money(v):
    return _num(v).quantize(CENT, rounding=ROUND_HALF_UP)


def _int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(str(v).strip())
    except ValueError:
        return None


def fold(snapshot, log):
    state = {b["id"]: dict(b, applied=0) for b in snapshot}
    seen = set()
    for cmd in sorted(log, key=lambda r: r["seq"]):
        if cmd["seq"] in seen or cmd["op"] not in BOOKING_OPS:
            continue
        seen.add(cmd["seq"])
        b = state.get(cmd["entity_id"])
        try:
            body = json.loads(cmd["body"])
        except ValueError:
            body = None
        if b is None or not isinstance(body, dict):
            continue
        op, s, changed = cmd["op"], b["status"], False
        if op == "cancel" and s not in ("checked_in", "checked_out", "cancelled"):
            b["status"], changed = "cancelled", True
        elif op in ("no_show", "check_in") and s in ("confirmed", "pending"):
            b["status"], changed = ("no_show" if op == "no_show" else "checked_in"), True
            if op == "check_in" and _int(body.get("room_id")) is not None:
                b["room_id"] = _int(body.get("room_id"))
        elif op == "check_out" and s == "checked_in":
            b["status"], changed = "checked_out", True
        elif op == "upgrade" and _int(body.get("room_type_id")) is not None:
            b["room_type_id"], changed = _int(body["room_type_id"]), True
            if _int(body.get("room_id")) is not None:
                b["room_id"] = _int(body["room_id"])
        elif op == "update_booking":
            keys = [k for k in EDITABLE if k in body]
            if keys and ("status" not in body or body["status"] is None or body["status"] in BOOKING_STATUSES):
                changed = True
                if "status" in body:
                    b["status"] = body["status"]
                if "room_id" in body:
                    b["room_id"] = _int(body["room_id"])
                if "is_vip" in body:
                    b["is_vip"] = body["is_vip"] if isinstance(body["is_vip"], bool) else None
        elif op == "set_vip":
            b["is_vip"], changed = True, True
        elif op in ("payment", "refund") and _num(body.get("amount")) not in (None, 0) and (
                op == "refund" or (body.get("method") not in (None, "") and str(body.get("method")).strip())):
            amt = _money(body["amount"])
            b["amount_paid"] += amt if op == "payment" else -amt
            changed = True
        elif op == "discount" and _num(body.get("discount_amount")) not in (None, 0):
            d = _money(body["discount_amount"])
            b["discount_amount"] += d
            b["total_amount"] -= d
            changed = True
        elif op == "extra_charge" and _num(body.get("amount")) not in (None, 0) and str(
                body.get("description") or "").strip():
            q = _int(body.get("quantity")) or 1
            b["extra_charges"] += _money(body["amount"]) * q
            changed = True
        if changed:
            b["applied"] += 1
    return {k: v for k, v in state.items() if v["applied"] > 0}


def test_replay_equals_sequential_fold(spark, sf01):
    t = Tables(spark, sf01)
    snap = [r.asDict() for r in conform(t.bookings, "bookings").collect()]
    log = [r.asDict() for r in t.request_log.filter(t.request_log.op.isin(BOOKING_OPS)).collect()]
    expected = fold(snap, log)
    got = {r.booking_id: r.asDict() for r in replay_booking_commands(t).collect()}
    assert set(got) == set(expected)
    cols = ["status", "room_type_id", "room_id", "is_vip", "amount_paid", "discount_amount", "total_amount",
            "extra_charges", "applied"]
    mismatches = [(k, c, got[k][c], expected[k][c]) for k in got for c in cols if got[k][c] != expected[k][c]]
    assert not mismatches[:10]
