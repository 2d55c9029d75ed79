"""How many orders each restaurant should expect in the hours to come."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierflow.functions.expressions import ts_lit

#: Days of the shared daily profile that weigh as much as one restaurant's own days. Few restaurants fill every hour with enough
#: orders to tell a busy hour from a lucky one.
PROFILE_DAYS = 60
#: Orders without any growth that the growth of the last week is mixed with, so that a handful of orders shows none.
STEADY_ORDERS = 100


def demand_forecast(orders: DataFrame, start: _dt.datetime, days: int = 21) -> DataFrame:
    """Orders expected per restaurant and clock hour of the week from ``start``, learned from the ``days`` before it.

    A restaurant's mean for an hour of the day is mixed with its daily mean spread over the day as all restaurants' orders are, and
    then raised or lowered as all orders of the last week were. Only restaurants with an order in those days get rows.
    """
    week_ago = ts_lit(start - _dt.timedelta(days=7))
    known = orders.where("restaurant_id IS NOT NULL").where(
        (F.col("creation_datetime") >= ts_lit(start - _dt.timedelta(days=days))) & (F.col("creation_datetime") < ts_lit(start)))
    own = known.groupBy("restaurant_id", F.hour("creation_datetime").alias("of_day")).agg(
        F.count("*").alias("own"), F.count_if(F.col("creation_datetime") >= week_ago).alias("recent"))
    every = Window.partitionBy()  # over the 24 hours of the day
    growth = (F.sum("recent").over(every) + STEADY_ORDERS) / (F.sum("all").over(every) * 7 / days + STEADY_ORDERS)
    profile = own.groupBy("of_day").agg(F.sum("own").alias("all"), F.sum("recent").alias("recent")).select(
        "of_day", (F.col("all") / F.sum("all").over(every)).alias("share"), growth.alias("growth"))
    week = own.groupBy("restaurant_id").agg(F.sum("own").alias("total")).withColumn(
        "hour", F.explode(F.sequence(ts_lit(start), ts_lit(start + _dt.timedelta(hours=167)), F.expr("INTERVAL 1 HOUR"))))
    rows = week.withColumn("of_day", F.hour("hour")).join(F.broadcast(profile), "of_day", "left").join(
        own.drop("recent"), ["restaurant_id", "of_day"], "left")
    spread = PROFILE_DAYS * F.col("total") / days * F.col("share")
    expected = (F.coalesce("own", F.lit(0)) + spread) / (days + PROFILE_DAYS) * F.col("growth")
    return rows.select("restaurant_id", "hour", F.coalesce(expected, F.lit(0.0)).alias("expected_orders"))
