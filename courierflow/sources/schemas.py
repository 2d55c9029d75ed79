"""Declared schemas of every table and log. Nothing is inferred.

Time of day is an ``int`` of seconds since midnight; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, D, I = T.LongType(), T.StringType(), T.BooleanType(), T.DoubleType(), T.IntegerType()
TS = T.TimestampNTZType()
DATE = T.DateType()
SHORT = T.ShortType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RESTAURANTS = _schema(
    ("id", L), ("name", S), ("address", S), ("phone", S), ("pass_hash", S),
    ("location_lat", D), ("location_lng", D),
    ("working_from", T.ArrayType(I)), ("working_till", T.ArrayType(I)),
    ("is_working", B), ("is_deleted", B), ("creation_datetime", TS), ("email", S),
)

COURIERS = _schema(
    ("id", L), ("name", S), ("surname", S), ("patronymic", S), ("phone", S), ("pass_hash", S),
    ("is_blocked", B), ("is_warned", B), ("is_deleted", B), ("is_in_order", B),
    ("current_rate_amount", L), ("current_rate_count", L), ("picture", S),
    ("cash", L), ("term", L), ("salary", L), ("creation_datetime", TS), ("email", S),
)

CURATORS = _schema(
    ("id", L), ("name", S), ("surname", S), ("patronymic", S), ("phone", S), ("pass_hash", S),
    ("is_deleted", B), ("picture", S), ("creation_datetime", TS),
)

ADMINS = CURATORS
ROUTES = _schema(
    ("id", L), ("from_lat", D), ("from_lng", D), ("to_lat", D), ("to_lng", D), ("metres", D), ("rank", I))

SHIFTS = _schema(
    ("id", L), ("courier_id", L), ("start_time", I), ("end_time", I), ("session_day", DATE),
    ("end_real_time", I), ("has_terminal", B), ("transport", S),
)

DELIVERY_ORDERS = _schema(
    ("id", L), ("restaurant_id", L), ("session_id", L), ("details", S), ("is_big_order", B),
    ("delivery_address", S), ("address_lat", D), ("address_lng", D), ("method", S),
    ("courier_share", L), ("order_price", L), ("cooking_time", I), ("client_phone", S),
    ("client_comment", S), ("status", S), ("finalize_comment", S), ("finalize_datetime", TS),
    ("take_datetime", TS), ("delivery_datetime", TS), ("creation_datetime", TS),
)

COURIERS_APPROVALS = _schema(("id", L), ("courier_id", L), ("order_id", L), ("datetime", TS))

COURIER_RATING = _schema(("id", L), ("courier_id", L), ("order_id", L), ("look", SHORT), ("politeness", SHORT))

NOTIFICATIONS = _schema(("id", L), ("title", S), ("message", S), ("creation_datetime", TS))

NOTIFICATIONS_TO_COURIERS = _schema(("id", L), ("courier_id", L), ("notific_id", L))

ORDER_COMMANDS = _schema(
    ("seq", L), ("ts", TS), ("order_id", L), ("kind", S), ("courier_id", L), ("session_id", L),
    ("is_success", B), ("courier_fault", B), ("comment", S), ("payload", S),
)

COURIER_REQUESTS = _schema(
    ("seq", L), ("ts", TS), ("courier_id", L), ("kind", S), ("session_id", L),
    ("lat", D), ("lng", D), ("body", S),
)

LOCATION = _schema(("lat", D), ("lng", D))
COURIER_PINGS = _schema(("seq", L), ("courier_id", L), ("location", LOCATION), ("timestamp", L))

AUTH = _schema(("id", L), ("login", S), ("auth_type", S), ("roles", T.ArrayType(S)))

TABLE_SCHEMAS = {
    "restaurants": RESTAURANTS,
    "couriers": COURIERS,
    "curators": CURATORS,
    "admins": ADMINS,
    "routes": ROUTES,
    "shifts": SHIFTS,
    "delivery_orders": DELIVERY_ORDERS,
    "couriers_approvals": COURIERS_APPROVALS,
    "courier_rating": COURIER_RATING,
    "notifications": NOTIFICATIONS,
    "notifications_to_couriers": NOTIFICATIONS_TO_COURIERS,
    "order_commands": ORDER_COMMANDS,
    "courier_requests": COURIER_REQUESTS,
    "courier_pings": COURIER_PINGS,
    "auth": AUTH,
}
