"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.rules import CARD, DEFAULT_RULES, DONE_STATUSES, FINAL_STATUSES, Rules


def ts_lit(value: _dt.datetime | str) -> Column:
    """A zone-less timestamp literal (comparable with ``timestamp_ntz`` columns)."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.lit(text).cast(T.TimestampNTZType())


def date_lit(value: _dt.date | str) -> Column:
    text = value.isoformat() if isinstance(value, _dt.date) else str(value)
    return F.lit(text).cast(T.DateType())


def idiv(a: Column, b: int | Column) -> Column:
    """Integer division truncating toward zero, like SQL ``div``."""
    b_col = b if isinstance(b, Column) else F.lit(b).cast("long")
    return F.call_function("div", a, b_col)


def _half_angle_asin(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """``asin(sqrt(h))`` of the haversine formula. ``h`` is capped at 1 because rounding
    can push it just above, where ``asin`` is undefined. A missing coordinate gives null."""
    dlat = F.radians(lat2) - F.radians(lat1)
    dlng = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    return F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def haversine_miles(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                    rules: Rules = DEFAULT_RULES) -> Column:
    """Great-circle distance in miles: ``2 * R * asin(sqrt(h))``."""
    return F.lit(2 * rules.earth_radius_miles) * _half_angle_asin(lat1, lng1, lat2, lng2)


def haversine_metres(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                     rules: Rules = DEFAULT_RULES) -> Column:
    """Great-circle distance in metres: ``2 * R * metres_per_mile * asin(sqrt(h))``."""
    return F.lit(2 * rules.earth_radius_miles * rules.metres_per_mile) * _half_angle_asin(lat1, lng1, lat2, lng2)


def tod_from_text(text: Column) -> Column:
    """``HH:MM:SS`` (hours 00-23, minutes and seconds 00-59) to seconds since midnight;
    anything else gives null."""
    ok = text.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    seconds = (
        F.substring(text, 1, 2).cast("int") * 3600
        + F.substring(text, 4, 2).cast("int") * 60
        + F.substring(text, 7, 2).cast("int")
    )
    return F.when(ok, seconds)


def tod_text(seconds: Column) -> Column:
    """Seconds since midnight as ``HH:MM:SS``."""
    return F.format_string(
        "%02d:%02d:%02d",
        idiv(seconds, 3600).cast("int"),
        idiv(seconds % 3600, 60).cast("int"),
        (seconds % 60).cast("int"),
    )


def tod_of(ts: Column) -> Column:
    """Time of day of a timestamp, in whole seconds since midnight."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))).cast("int")


def at_tod(day: Column, seconds: Column) -> Column:
    """The zone-less timestamp of a day plus a time of day in seconds."""
    return F.to_timestamp_ntz(day.cast("string")) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)")
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a zone-less timestamp read as UTC (fractions dropped)."""
    return F.timestamp_diff("SECOND", ts_lit("1970-01-01 00:00:00"), ts)


def password_digest(password: Column) -> Column:
    """Base64 text of the SHA-256 of a password, as stored in ``pass_hash``."""
    return F.base64(F.unhex(F.sha2(password, 256)))


def seeded_uuid(seed: int, *parts: Column) -> Column:
    """A repeatable 36-character token, lower-case hex in 8-4-4-4-12 groups."""
    h = F.sha2(F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def card_surcharged(share: Column, method: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Courier share after the card surcharge; the division truncates toward zero."""
    return F.when(method == CARD, idiv(share * rules.card_surcharge_percent, 100)).otherwise(share)


def is_final(status: Column) -> Column:
    return status.isin(*FINAL_STATUSES)


def is_done(status: Column) -> Column:
    return status.isin(*DONE_STATUSES)
