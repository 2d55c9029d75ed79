"""Jobs over the snapshot tables of a data folder: listings, lookups and boards.

Each job takes a session and the folder holding the tables, plus its parameters,
and returns a DataFrame; nothing is collected to Spark's driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators import views
from courierflow.sources.tables import Tables


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.active_accounts(t.couriers, t.restaurants, t.curators)


def accounts_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couriers that have pending offers, looked up by id."""
    t = Tables(spark, data_dir)
    ids = t.couriers_approvals.select("courier_id")
    return views.accounts_by_id(t.couriers, ids).select(
        "id", "name", "surname", "patronymic", "phone", "is_blocked", "is_warned", "is_in_order",
        "salary", "cash", "term")


def orders_by_restaurant(spark: SparkSession, data_dir: str, ids: tuple[int, ...] = (1,)) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.orders_by_restaurant(t.delivery_orders, ids).select(
        "id", "restaurant_id", "session_id", "status", "method", "order_price", "courier_share",
        "creation_datetime", "finalize_datetime")


def orders_by_session(spark: SparkSession, data_dir: str, day: _dt.date = _dt.date(2025, 3, 27)) -> DataFrame:
    """Orders of every shift of one day."""
    t = Tables(spark, data_dir)
    ids = t.shifts.filter(F.col("session_day") == F.lit(day.isoformat()).cast("date")).select("id")
    return views.orders_by_session(t.delivery_orders, ids).select(
        "id", "session_id", "restaurant_id", "status", "method", "order_price", "courier_share",
        "creation_datetime")


def sessions_by_courier(spark: SparkSession, data_dir: str, ids: tuple[int, ...] = (1,)) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.sessions_by_courier(t.shifts, ids)


def orders_by_courier(spark: SparkSession, data_dir: str, ids: tuple[int, ...] = (1,)) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.orders_by_courier(t.delivery_orders, t.shifts, ids).select(
        "id", "session_id", "restaurant_id", "status", "order_price", "courier_share", "creation_datetime")


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.open_sessions(Tables(spark, data_dir).shifts)


def restaurant_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.restaurant_orders(t.delivery_orders, t.shifts, t.couriers)


def restaurant_live_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.restaurant_live_orders(views.restaurant_orders(t.delivery_orders, t.shifts, t.couriers, sort=False))


def restaurant_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.restaurant_order_history(
        views.restaurant_orders(t.delivery_orders, t.shifts, t.couriers, sort=False))


def courier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.courier_orders(t.delivery_orders, t.shifts, t.restaurants, t.courier_rating)


def courier_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.courier_current_orders(courier_orders(spark, data_dir))


def courier_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.courier_order_history(courier_orders(spark, data_dir))


def courier_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.courier_roster(t.couriers, t.shifts, t.delivery_orders)


def courier_info(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.courier_info(t.couriers, t.shifts, t.delivery_orders)


def restaurant_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.restaurant_report_rows(Tables(spark, data_dir).delivery_orders)


def supervisor_restaurant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.supervisor_restaurant_rows(t.delivery_orders, t.restaurants)


def courier_report_rows(spark: SparkSession, data_dir: str, day: _dt.date | None = _dt.date(2025, 3, 26)) -> DataFrame:
    t = Tables(spark, data_dir)
    return views.courier_report_rows(t.delivery_orders, t.shifts, day)
