"""Read-side views: boards for restaurants, couriers and the office, lookups by id
and the rows behind the reports.

Each view answers for every owner at once (all restaurants, all couriers); a
per-owner screen is a filter on top, which Catalyst pushes down to the scan.
Joins follow the schema: ``restaurants <- orders -> shifts -> couriers``.
Dimension sides (restaurants, shifts, couriers) are left to Catalyst and AQE:
they are broadcast when statistics show them small, and sort-merge joined otherwise.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.expressions import date_lit, is_done, is_final


def _ids_frame(ids: DataFrame | Iterable[int], spark_df: DataFrame, name: str = "id") -> DataFrame:
    """Normalise an id list (a DataFrame with one column, or Python ints) to a one-column frame."""
    if isinstance(ids, DataFrame):
        col = ids.columns[0]
        return ids.select(F.col(col).alias(name)).distinct()
    values = sorted({int(i) for i in ids})
    return spark_df.sparkSession.createDataFrame([(v,) for v in values], f"{name} bigint")


# --- accounts -----------------------------------------------------------------------------------

def active_accounts(couriers: DataFrame, restaurants: DataFrame, curators: DataFrame) -> DataFrame:
    """Undeleted couriers, restaurants and curators in one listing, without password digests."""
    def part(df: DataFrame, role: str, has_email: bool = True) -> DataFrame:
        return df.filter(~F.col("is_deleted")).select(
            F.lit(role).alias("role"), "id", "name", "phone",
            (F.col("email") if has_email else F.lit(None).cast("string")).alias("email"),
            "creation_datetime",
        )
    return part(couriers, "courier").unionByName(part(restaurants, "restaurant")).unionByName(
        part(curators, "curator", has_email=False))


def accounts_by_id(accounts: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Rows of ``accounts`` whose id is listed, skipping soft-deleted ones; repeated ids give one row."""
    wanted = _ids_frame(ids, accounts)
    return accounts.filter(~F.col("is_deleted")).join(wanted, "id", "left_semi")


# --- orders and shifts by owner ---------------------------------------------------------------

def orders_by_restaurant(orders: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    if isinstance(ids, DataFrame):
        return orders.join(_ids_frame(ids, orders, "restaurant_id"), "restaurant_id", "left_semi")
    return orders.filter(F.col("restaurant_id").isin([int(i) for i in ids]))


def orders_by_session(orders: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    if isinstance(ids, DataFrame):
        return orders.join(_ids_frame(ids, orders, "session_id"), "session_id", "left_semi")
    return orders.filter(F.col("session_id").isin([int(i) for i in ids]))


def sessions_by_courier(shifts: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    if isinstance(ids, DataFrame):
        return shifts.join(_ids_frame(ids, shifts, "courier_id"), "courier_id", "left_semi")
    return shifts.filter(F.col("courier_id").isin([int(i) for i in ids]))


def orders_by_courier(orders: DataFrame, shifts: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Orders from any shift of the given couriers; an order appears once."""
    their_shifts = sessions_by_courier(shifts, ids).select(F.col("id").alias("session_id"))
    return orders.join(their_shifts, "session_id", "left_semi")


def open_sessions(shifts: DataFrame) -> DataFrame:
    """Each courier's open shift (no real end yet); the highest id when there are several.

    ``max_by`` aggregates partially on the map side, so a courier with many
    shifts does not pile up in one task.
    """
    cols = ["id", "start_time", "end_time", "session_day", "has_terminal", "transport"]
    best = (
        shifts.filter(F.col("end_real_time").isNull())
        .groupBy("courier_id")
        .agg(F.max_by(F.struct(*cols), F.col("id")).alias("s"))
    )
    return best.select("courier_id", *[F.col(f"s.{c}").alias(c) for c in cols])


# --- restaurant boards ------------------------------------------------------------------------

ORDER_COLUMNS = (
    "restaurant_id", "session_id", "details", "is_big_order", "delivery_address", "address_lat",
    "address_lng", "method", "courier_share", "order_price", "cooking_time", "client_phone",
    "client_comment", "status", "finalize_comment", "finalize_datetime", "take_datetime",
    "delivery_datetime", "creation_datetime",
)


def restaurant_orders(orders: DataFrame, shifts: DataFrame, couriers: DataFrame, sort: bool = True) -> DataFrame:
    """Every order with its courier if any (through its shift), oldest first.

    There is no status filter: restaurants see every order here.
    """
    s = shifts.select(F.col("id").alias("session_id"), F.col("courier_id").alias("shift_courier_id"))
    c = couriers.select(
        F.col("id").alias("shift_courier_id"), F.col("id").alias("courier_id"),
        F.col("name").alias("courier_name"), F.col("surname").alias("courier_surname"),
        F.col("phone").alias("courier_phone"),
    )
    out = (
        orders.join(s, "session_id", "left")
        .join(c, "shift_courier_id", "left")
        .select(F.col("id").alias("order_id"), *ORDER_COLUMNS, "courier_id", "courier_name",
                "courier_surname", "courier_phone")
    )
    return out.orderBy("creation_datetime", "order_id") if sort else out


def restaurant_live_orders(rows: DataFrame) -> DataFrame:
    """Orders still open for the restaurant; a delivered order stays here until finalized."""
    return rows.filter(~is_final(F.col("status"))).select(
        "order_id", "restaurant_id", "status", "courier_id", "creation_datetime")


def restaurant_order_history(rows: DataFrame) -> DataFrame:
    return rows.filter(is_final(F.col("status"))).select(
        "order_id", "restaurant_id", "status", "courier_id", "finalize_datetime", "finalize_comment")


# --- courier boards ---------------------------------------------------------------------------

def first_ratings(ratings: DataFrame) -> DataFrame:
    """The first rating of each order (lowest id); later repeats are ignored."""
    best = ratings.groupBy("order_id").agg(
        F.min_by(F.struct("id", "courier_id", "look", "politeness"), F.col("id")).alias("r"))
    return best.select("order_id", "r.id", "r.courier_id", "r.look", "r.politeness")


def courier_orders(orders: DataFrame, shifts: DataFrame, restaurants: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each assigned order with both addresses and points and its rating if any."""
    s = shifts.select(F.col("id").alias("session_id"), "courier_id")
    r = restaurants.select(
        F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
        F.col("address").alias("restaurant_address"), F.col("location_lat").alias("restaurant_lat"),
        F.col("location_lng").alias("restaurant_lng"),
    )
    rt = first_ratings(ratings).select("order_id", "look", "politeness")
    return (
        orders.withColumnRenamed("id", "order_id")
        .join(s, "session_id", "inner")
        .join(r, "restaurant_id", "inner")
        .join(rt, "order_id", "left")
        .select(
            "order_id", "courier_id", "session_id", "restaurant_id", "restaurant_name",
            "restaurant_address", "restaurant_lat", "restaurant_lng", "delivery_address",
            "address_lat", "address_lng", "status", "method", "order_price", "courier_share",
            "creation_datetime", "look", "politeness",
        )
    )


def courier_current_orders(rows: DataFrame) -> DataFrame:
    """Orders the courier still works on; a refused order keeps its shift and shows here."""
    return rows.filter(~is_done(F.col("status"))).select("order_id", "courier_id", "status", "restaurant_id")


def courier_order_history(rows: DataFrame) -> DataFrame:
    return rows.filter(is_done(F.col("status"))).select("order_id", "courier_id", "status", "look", "politeness")


COURIER_PUBLIC = (
    "name", "surname", "patronymic", "phone", "is_blocked", "is_warned", "is_deleted", "is_in_order",
    "current_rate_amount", "current_rate_count", "salary", "cash", "term",
)


def courier_roster(couriers: DataFrame, shifts: DataFrame, orders: DataFrame) -> DataFrame:
    """Every courier with each open shift if any and that shift's orders if any."""
    open_shifts = shifts.filter(F.col("end_real_time").isNull()).select(
        F.col("courier_id").alias("id"), F.col("id").alias("session_id"))
    o = orders.select(F.col("session_id"), F.col("id").alias("order_id"), F.col("status").alias("order_status"))
    return (
        couriers.join(open_shifts, "id", "left")
        .join(o, "session_id", "left")
        .select(
            F.col("id").alias("courier_id"), *COURIER_PUBLIC,
            F.col("session_id").isNotNull().alias("is_in_session"), "session_id", "order_id", "order_status",
        )
    )


def courier_info(couriers: DataFrame, shifts: DataFrame, orders: DataFrame) -> DataFrame:
    """Profile and balances of each courier next to every order of each open shift."""
    c = couriers.select(
        F.col("id").alias("courier_id"), "name", "surname", "patronymic", "phone", "email", "picture",
        "is_blocked", "is_warned", "is_in_order", "current_rate_amount", "current_rate_count",
        "salary", "cash", "term",
    )
    s = shifts.filter(F.col("end_real_time").isNull()).select(
        F.col("id").alias("session_id"), "courier_id", "session_day", "start_time", "end_time",
        "transport", "has_terminal",
    )
    o = orders.select(
        F.col("id").alias("order_id"), "session_id", "status", "delivery_address", "order_price", "courier_share")
    return c.join(s, "courier_id").join(o, "session_id").select(
        "courier_id", "name", "surname", "patronymic", "phone", "email", "picture", "is_blocked",
        "is_warned", "is_in_order", "current_rate_amount", "current_rate_count", "salary", "cash",
        "term", "session_id", "session_day", "start_time", "end_time", "transport", "has_terminal",
        "order_id", "status", "delivery_address", "order_price", "courier_share",
    )


# --- report rows ------------------------------------------------------------------------------

def restaurant_report_rows(orders: DataFrame) -> DataFrame:
    """Finished orders with times, price, client and payment method."""
    return orders.filter(is_final(F.col("status"))).select(
        F.col("id").alias("order_id"), "restaurant_id", "status", "method", "order_price",
        "courier_share", "client_phone", "delivery_address", "creation_datetime", "take_datetime",
        "delivery_datetime", "finalize_datetime", "finalize_comment",
    )


def supervisor_restaurant_rows(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    r = restaurants.select(
        F.col("id").alias("restaurant_id"), F.col("name").alias("restaurant_name"),
        F.col("phone").alias("restaurant_phone"), F.col("address").alias("restaurant_address"),
    )
    return restaurant_report_rows(orders).join(r, "restaurant_id").select(
        "order_id", "restaurant_id", "restaurant_name", "restaurant_phone", "restaurant_address",
        "status", "method", "order_price", "courier_share", "finalize_datetime",
    )


def courier_report_rows(orders: DataFrame, shifts: DataFrame, day: _dt.date | None = None,
                        flat_fee: int = 1500) -> DataFrame:
    """Finished orders with their shift times and the courier's salary for the order.

    The salary is ``courier_share - flat_fee`` for failures too, as the daily report
    always showed it. ``day`` limits the rows to shifts of that day.
    """
    s = shifts.select(
        F.col("id").alias("session_id"), "courier_id", "session_day", "start_time", "end_time", "end_real_time")
    if day is not None:
        s = s.filter(F.col("session_day") == date_lit(day))
    o = orders.filter(is_final(F.col("status")))
    return o.join(s, "session_id").select(
        F.col("id").alias("order_id"), "courier_id", "session_day", "start_time", "end_time",
        "end_real_time", "status", "method", "order_price", "courier_share",
        (F.col("courier_share") - flat_fee).alias("courier_salary"), "delivery_address",
        "client_phone", "creation_datetime", "take_datetime", "delivery_datetime", "finalize_datetime",
    )


def supervisor_courier_rows(orders: DataFrame, shifts: DataFrame, couriers: DataFrame,
                            day: _dt.date | None = None, flat_fee: int = 1500) -> DataFrame:
    """Courier report rows with the courier's name and phone and the delivery cost."""
    c = couriers.select(F.col("id").alias("courier_id"), "name", "surname", "phone")
    return courier_report_rows(orders, shifts, day, flat_fee).join(c, "courier_id").select(
        "order_id", "courier_id", "name", "surname", "phone", "session_day", "start_time",
        "end_time", "end_real_time", "client_phone", "status", "method", "order_price",
        F.col("courier_share").alias("delivery_cost"), "courier_salary", "creation_datetime",
        "finalize_datetime",
    )


# --- boards with positions --------------------------------------------------------------------

def board_with_locations(board: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach each courier's latest position (lat, lng, timestamp) to a board keyed by courier_id."""
    loc = locations.select(
        "courier_id", F.col("lat").alias("courier_lat"), F.col("lng").alias("courier_lng"),
        F.col("timestamp").alias("position_timestamp"))
    return board.join(loc, "courier_id", "left")
