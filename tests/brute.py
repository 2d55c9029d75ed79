"""Plain-Python versions of the order fold and other sequential rules, written
independently of the Spark code, applied one event at a time. Used as the
brute-force side of the property tests on small tables."""

from __future__ import annotations

import json
import math
import re

import duckdb

FINAL = {"Success", "FailureByCourier", "FailureByRestaurant"}
KINDS = {"create", "offer", "take", "refuse", "expire", "ready", "pick", "deliver", "finalize"}
TOD = re.compile(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\Z")


def read(data_dir: str, table: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _num(v):
    return (isinstance(v, (int, float)) and not isinstance(v, bool)) and not (isinstance(v, float) and math.isnan(v))


def parse_tod(text):
    if not isinstance(text, str) or not TOD.match(text):
        return None
    h, m, s = text.split(":")
    return int(h) * 3600 + int(m) * 60 + int(s)


def trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def decode_payload(payload):
    """Decoded order fields, or None when the payload is invalid."""
    try:
        d = json.loads(payload)
    except (TypeError, ValueError):
        return None
    if not isinstance(d, dict):
        return None
    spec = {
        "restaurant_id": _int, "courier_share": _int, "order_price": _int,
        "details": lambda v: isinstance(v, str), "delivery_address": lambda v: isinstance(v, str),
        "client_phone": lambda v: isinstance(v, str), "client_comment": lambda v: isinstance(v, str),
        "is_big_order": lambda v: isinstance(v, bool), "address_lat": _num, "address_lng": _num,
        "method": lambda v: v in ("Cash", "Card", "AlreadyPayed"), "cooking_time": lambda v: parse_tod(v) is not None,
    }
    for k, ok in spec.items():
        if k not in d or not ok(d[k]):
            return None
    out = dict(d)
    out["cooking_time"] = parse_tod(d["cooking_time"])
    if d["method"] == "Card":
        out["courier_share"] = trunc_div(d["courier_share"] * 104, 100)
    return out


def fold_orders(orders: list[dict], offers: list[dict], commands: list[dict]):
    """Returns (state by order id, list of (seq, accepted, order_id, kind, courier_id, ts))."""
    state = {}
    for o in orders:
        s = dict(o)
        s["pending"] = set()
        s["rejected"] = 0
        state[o["id"]] = s
    for a in offers:
        if a["order_id"] in state:
            state[a["order_id"]]["pending"].add(a["courier_id"])
    seen = set()
    cmds = []
    for c in sorted(commands, key=lambda c: (c["ts"], c["seq"])):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        cmds.append(c)
    log = []
    for c in cmds:
        oid, kind = c["order_id"], c["kind"]
        s = state.get(oid)
        ok = False
        if kind == "create":
            if s is None:
                p = decode_payload(c["payload"])
                if p is not None:
                    s = {k: p[k] for k in ("restaurant_id", "courier_share", "order_price", "method")}
                    s.update(id=oid, session_id=None, status="CourierFinding", take_datetime=None,
                             delivery_datetime=None, finalize_datetime=None, finalize_comment=None,
                             creation_datetime=c["ts"], pending=set(), rejected=0)
                    state[oid] = s
                    ok = True
                    log.append((c["seq"], True, oid, kind, c["courier_id"], c["ts"]))
                    continue
        elif s is not None and kind in KINDS:
            st = s["status"]
            cid = c["courier_id"]
            if kind == "offer" and st == "CourierFinding":
                s["status"], s["session_id"] = "CourierConfirmation", c["session_id"]
                s["pending"].add(cid)
                ok = True
            elif kind in ("take", "refuse", "expire") and st == "CourierConfirmation" and cid in s["pending"]:
                s["pending"].discard(cid)
                if kind == "take":
                    s["status"], s["take_datetime"] = "Cooking", c["ts"]
                else:
                    s["status"] = "CourierFinding"
                ok = True
            elif kind == "ready" and st == "Cooking":
                s["status"] = "ReadyForDelivery"
                ok = True
            elif kind == "pick" and st == "ReadyForDelivery":
                s["status"], s["take_datetime"] = "Delivering", c["ts"]
                ok = True
            elif kind == "deliver" and st == "Delivering":
                s["status"], s["delivery_datetime"] = "Delivered", c["ts"]
                ok = True
            elif kind == "finalize" and st not in FINAL and (not c["is_success"] or st == "Delivered"):
                if c["is_success"]:
                    s["status"] = "Success"
                elif c["courier_fault"]:
                    s["status"] = "FailureByCourier"
                else:
                    s["status"] = "FailureByRestaurant"
                s["finalize_comment"], s["finalize_datetime"] = c["comment"], c["ts"]
                ok = True
        if s is not None:
            if not ok:
                s["rejected"] += 1
        log.append((c["seq"], ok, oid, kind, c["courier_id"], c["ts"]))
    return state, log


def serial_dispatch(pairs: list[dict], order_key) -> dict:
    """Requests in ``order_key`` order each take the nearest candidate not yet taken."""
    by_req = {}
    for p in pairs:
        by_req.setdefault(p["seq"], []).append(p)
    taken = set()
    out = {}
    for seq in sorted(by_req, key=lambda s: order_key(by_req[s][0])):
        best = None
        for p in sorted(by_req[seq], key=lambda p: (p["raw"], p["order_id"])):
            if p["order_id"] not in taken:
                best = p
                break
        if best is not None:
            taken.add(best["order_id"])
            out[seq] = best["order_id"]
    return out
