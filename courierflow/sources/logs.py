"""Decoding of the event logs: new orders, new shifts and payout requests.

Logs arrive at least once: rows that share a ``seq`` are copies and count once.
JSON bodies are parsed into Spark's VARIANT type, so a validator can tell a
missing field, a JSON ``null``, a string where a number belongs, and a truncated
body apart, all without leaving the JVM. Rows that fail are kept with a reason
for the quarantine table instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.functions.expressions import card_surcharged, tod_from_text
from courierflow.rules import COURIER_FINDING, DEFAULT_RULES, PAY_METHODS, TRANSPORTS, Rules

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per ``seq``: delivered copies of an event are identical."""
    return log.dropDuplicates(["seq"])


def _kind(v: Column, field: str) -> Column:
    """The JSON type of a field of a parsed body (``STRING``, ``BIGINT``, ``BOOLEAN``, ``VOID``...)."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Reason of the first failed check, or null when all pass."""
    out = F.lit(None).cast("string")
    for reason, ok in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


# Fields of a create payload and the JSON kind each must have.
ORDER_FIELDS = (
    ("restaurant_id", "integer"), ("details", "string"), ("is_big_order", "boolean"),
    ("delivery_address", "string"), ("address_lat", "number"), ("address_lng", "number"),
    ("method", "string"), ("courier_share", "integer"), ("order_price", "integer"),
    ("cooking_time", "string"), ("client_phone", "string"), ("client_comment", "string"),
)


def _kind_ok(v: Column, field: str, kind: str) -> Column:
    k = _kind(v, field)
    if kind == "integer":
        return k.isin(*INTEGER_TYPES)
    if kind == "number":
        return _is_number(k)
    if kind == "string":
        return k == "STRING"
    if kind == "boolean":
        return k == "BOOLEAN"
    raise ValueError(kind)


def decode_order_payload(payload: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Decode a create payload into a struct with ``reason`` (null when valid) and the
    order fields. ``courier_share`` is returned after the card surcharge."""
    v = F.try_parse_json(payload)
    top = F.schema_of_variant(v)
    checks: list[tuple[str, Column]] = [
        ("malformed_json", v.isNotNull()),
        ("not_an_object", top.startswith("OBJECT")),
    ]
    checks += [(f"bad_{name}", _kind_ok(v, name, kind)) for name, kind in ORDER_FIELDS]
    method = F.try_variant_get(v, "$.method", "string")
    cooking = tod_from_text(F.try_variant_get(v, "$.cooking_time", "string"))
    checks += [("bad_method_value", method.isin(*PAY_METHODS)), ("bad_cooking_time_value", cooking.isNotNull())]
    share = F.try_variant_get(v, "$.courier_share", "bigint")
    return F.struct(
        _first_failure(checks).alias("reason"),
        F.try_variant_get(v, "$.restaurant_id", "bigint").alias("restaurant_id"),
        F.try_variant_get(v, "$.details", "string").alias("details"),
        F.try_variant_get(v, "$.is_big_order", "boolean").alias("is_big_order"),
        F.try_variant_get(v, "$.delivery_address", "string").alias("delivery_address"),
        F.try_variant_get(v, "$.address_lat", "double").alias("address_lat"),
        F.try_variant_get(v, "$.address_lng", "double").alias("address_lng"),
        method.alias("method"),
        card_surcharged(share, method, rules).alias("courier_share"),
        F.try_variant_get(v, "$.order_price", "bigint").alias("order_price"),
        cooking.alias("cooking_time"),
        F.try_variant_get(v, "$.client_phone", "string").alias("client_phone"),
        F.try_variant_get(v, "$.client_comment", "string").alias("client_comment"),
    )


NEW_ORDER_COLUMNS = (
    "id", "restaurant_id", "session_id", "details", "is_big_order", "delivery_address", "address_lat",
    "address_lng", "method", "courier_share", "order_price", "cooking_time", "client_phone",
    "client_comment", "status", "creation_datetime",
)


def decoded_creates(commands: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every distinct create command with its decoded payload in column ``p``."""
    creates = distinct_events(commands.filter(F.col("kind") == "create"))
    return creates.select("seq", "ts", "order_id", decode_order_payload(F.col("payload"), rules).alias("p"))


def ingest_new_orders(commands: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """New order rows from valid create payloads; the earliest valid create of an id wins."""
    valid = decoded_creates(commands, rules).filter(F.col("p.reason").isNull())
    first = valid.groupBy("order_id").agg(F.min_by(F.struct("ts", "p"), F.struct("ts", "seq")).alias("c"))
    return first.select(
        F.col("order_id").alias("id"), "c.p.restaurant_id", F.lit(None).cast("bigint").alias("session_id"),
        "c.p.details", "c.p.is_big_order", "c.p.delivery_address", "c.p.address_lat", "c.p.address_lng",
        "c.p.method", "c.p.courier_share", "c.p.order_price", "c.p.cooking_time", "c.p.client_phone",
        "c.p.client_comment", F.lit(COURIER_FINDING).alias("status"), F.col("c.ts").alias("creation_datetime"),
    )


def quarantined_creates(commands: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Create commands whose payload fails validation, with the reason."""
    return decoded_creates(commands, rules).filter(F.col("p.reason").isNotNull()).select(
        "seq", "ts", "order_id", F.col("p.reason").alias("reason"))


# --- shifts ------------------------------------------------------------------------------------

def decode_shift_body(body: Column) -> Column:
    v = F.try_parse_json(body)
    start = tod_from_text(F.try_variant_get(v, "$.start_time", "string"))
    end = tod_from_text(F.try_variant_get(v, "$.end_time", "string"))
    transport = F.try_variant_get(v, "$.transport", "string")
    checks = [
        ("malformed_json", v.isNotNull()),
        ("not_an_object", F.schema_of_variant(v).startswith("OBJECT")),
        ("bad_start_time", (_kind(v, "start_time") == "STRING") & start.isNotNull()),
        ("bad_end_time", (_kind(v, "end_time") == "STRING") & end.isNotNull()),
        ("bad_has_terminal", _kind(v, "has_terminal") == "BOOLEAN"),
        ("bad_transport", (_kind(v, "transport") == "STRING") & transport.isin(*TRANSPORTS)),
    ]
    return F.struct(
        _first_failure(checks).alias("reason"), start.alias("start_time"), end.alias("end_time"),
        F.try_variant_get(v, "$.has_terminal", "boolean").alias("has_terminal"), transport.alias("transport"),
    )


def _shift_requests(requests: DataFrame) -> DataFrame:
    rows = distinct_events(requests.filter((F.col("kind") == "start_shift") & F.col("session_id").isNotNull()))
    return rows.select("seq", "ts", "courier_id", "session_id", decode_shift_body(F.col("body")).alias("b"))


def ingest_shift_requests(requests: DataFrame, with_start_ts: bool = False) -> DataFrame:
    """New shift rows from valid start_shift requests: the sender is the courier, the day is
    the arrival date; the earliest valid request of a session id wins."""
    valid = _shift_requests(requests).filter(F.col("b.reason").isNull())
    first = valid.groupBy("session_id").agg(
        F.min_by(F.struct("ts", "courier_id", "b"), F.struct("ts", "seq")).alias("r"))
    cols = [
        F.col("session_id").alias("id"), F.col("r.courier_id").alias("courier_id"),
        F.col("r.b.start_time").alias("start_time"), F.col("r.b.end_time").alias("end_time"),
        F.to_date(F.col("r.ts")).alias("session_day"), F.lit(None).cast("int").alias("end_real_time"),
        F.col("r.b.has_terminal").alias("has_terminal"), F.col("r.b.transport").alias("transport"),
    ]
    if with_start_ts:
        cols.append(F.col("r.ts").alias("request_ts"))
    return first.select(*cols)


def quarantined_shift_requests(requests: DataFrame) -> DataFrame:
    return _shift_requests(requests).filter(F.col("b.reason").isNotNull()).select(
        "seq", "ts", "courier_id", "session_id", F.col("b.reason").alias("reason"))


def all_shifts(shifts: DataFrame, requests: DataFrame) -> DataFrame:
    """Snapshot shifts plus shifts opened by request, with ``start_ts``: the planned start,
    or the start request's arrival when that is later. A snapshot shift keeps its id."""
    from courierflow.functions.expressions import at_tod

    new = ingest_shift_requests(requests, with_start_ts=True)
    new = new.join(shifts.select("id"), "id", "left_anti")
    old = shifts.withColumn("request_ts", F.lit(None).cast("timestamp_ntz"))
    both = old.unionByName(new)
    planned = at_tod(F.col("session_day"), F.col("start_time"))
    return both.withColumn(
        "start_ts", F.when(F.col("request_ts") > planned, F.col("request_ts")).otherwise(planned)
    ).drop("request_ts")


# --- payouts -----------------------------------------------------------------------------------

def payout_requests(requests: DataFrame) -> DataFrame:
    """Payout requests whose body is a JSON object, with the four flags (missing is false)
    and ``target``: the one balance the first true flag names (all, salary, card, cash)."""
    rows = distinct_events(requests.filter(F.col("kind") == "payout"))
    v = F.try_parse_json(F.col("body"))
    flags = {f: F.coalesce(F.try_variant_get(v, f"$.{f}", "boolean"), F.lit(False)) for f in ("all", "salary", "card", "cash")}
    target = (
        F.when(flags["all"], "all").when(flags["salary"], "salary").when(flags["card"], "card")
        .when(flags["cash"], "cash")
    )
    return rows.select(
        "seq", "ts", "courier_id",
        (v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")).alias("is_valid"),
        target.alias("target"),
    )
