"""Summaries for the office: what couriers earn and how far they go, how they answer offers, how long
orders take and which statuses they pass, which commands are refused, who the clients are, whether
enough couriers are on shift, how shifts are used, and which demand to expect."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierflow.functions.expressions import at_tod, haversine_metres
from courierflow.operators import activity, forecast, ledger, lifecycle
from courierflow.operators.reports import scratch_root
from courierflow.plans.lifecycle_jobs import folded_log
from courierflow.rules import CARD, DEFAULT_RULES, SUCCESS, Rules
from courierflow.sources.tables import Tables


def courier_weekly_earnings(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Paid orders, salary and takings of every courier per Monday week of finalization."""
    t = Tables(spark, data_dir)
    paid = t.delivery_orders.filter(
        F.col("status").isin("Success", "FailureByRestaurant") & F.col("finalize_datetime").isNotNull())
    shifts = t.shifts.select(F.col("id").alias("session_id"), "courier_id")
    week = F.to_date(F.date_trunc("week", "finalize_datetime")).alias("week_start")
    return ledger.order_amounts(paid, rules).join(shifts, "session_id").groupBy("courier_id", week).agg(
        F.count("*").alias("paid_orders"), F.sum("salary_amount").alias("salary"),
        F.sum("cash_amount").alias("cash"), F.sum("term_amount").alias("term"))


def courier_daily_distance(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Metres between successive positions of every courier per UTC day.

    A removal breaks the track. Repeated pings follow each other in the order of the track, so they are
    skipped there without a shuffle of their own.
    """
    lat, lng = F.col("location.lat"), F.col("location.lng")
    usable = F.col("location").isNull() | (lat.isNotNull() & lng.isNotNull() & ~((lat == 0) & (lng == 0)))
    pings = Tables(spark, data_dir).courier_pings.filter(usable).select(
        "courier_id", "seq", "timestamp", lat.alias("lat"), lng.alias("lng"),
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("timestamp") / 86400).cast("int")).alias("day"))
    track = Window.partitionBy("courier_id", "day").orderBy("timestamp", "seq")
    steps = pings.select("*", *[F.lag(c).over(track).alias(f"last_{c}") for c in ("seq", "lat", "lng")])
    steps = steps.filter(F.col("lat").isNotNull() & ~F.col("seq").eqNullSafe(F.col("last_seq")))
    metres = haversine_metres(F.col("last_lat"), F.col("last_lng"), F.col("lat"), F.col("lng"), rules)
    return steps.groupBy("courier_id", "day").agg(
        F.count("*").alias("positions"), F.count("last_lat").alias("legs"),
        F.coalesce(F.sum(F.when(F.col("last_lat").isNotNull(), metres)), F.lit(0.0)).alias("metres"))


def _accepted_at(kind: str) -> Column:
    """When the log's accepted command of this kind came; an order has one of each at most."""
    return F.get(F.filter("s.outcomes", lambda o: (o["kind"] == kind) & o["reason"].isNull()), F.lit(0))["ts"]


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / 1_000_000


def restaurant_order_times(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean seconds of cooking, waiting for the courier and delivery per restaurant and day of creation."""
    orders = folded_log(Tables(spark, data_dir), rules).filter("s.exists AND s.p.restaurant_id IS NOT NULL").select(
        F.col("s.p.restaurant_id").alias("restaurant_id"), F.to_date("s.creation_datetime").alias("day"),
        _seconds(_accepted_at("take"), _accepted_at("ready")).alias("cooking"),
        _seconds(_accepted_at("ready"), _accepted_at("pick")).alias("waiting"),
        _seconds(F.col("s.take_datetime"), F.col("s.delivery_datetime")).alias("delivery"))
    times = orders.filter("coalesce(cooking, waiting, delivery) IS NOT NULL").groupBy("restaurant_id", "day")
    return times.agg(
        F.count("cooking").alias("cooked_orders"), F.avg("cooking").alias("cooking_seconds"),
        F.count("waiting").alias("waited_orders"), F.avg("waiting").alias("waiting_seconds"),
        F.count("delivery").alias("delivered_orders"), F.avg("delivery").alias("delivery_seconds"))


def rejected_command_summary(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Refused order commands per day, kind and reason."""
    rejected = lifecycle.rejected_commands(folded_log(Tables(spark, data_dir), rules))
    reason = (
        F.when(F.col("reason").startswith("invalid_payload"), "invalid_payload")
        .when(F.col("reason") == "no_pending_offer", "no_offer")
        .when(F.col("reason").isin("already_final", "not_delivered"), "wrong_status")
        .otherwise(F.col("reason"))
    )
    return rejected.groupBy(F.to_date("ts").alias("day"), "kind", reason.alias("reason")).agg(
        F.count("*").alias("commands"))


def client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spending and last address of every client, known by the last ten digits of the phone."""
    orders = Tables(spark, data_dir).delivery_orders.withColumn(
        "digits", F.regexp_replace("client_phone", "[^0-9]", "")).filter("digits != ''")
    success = F.col("status") == SUCCESS
    return orders.groupBy(F.expr("right(digits, 10)").alias("client")).agg(
        F.count("*").alias("orders"), F.count_if(success).alias("successful_orders"),
        F.coalesce(F.sum(F.when(success, F.col("order_price"))), F.lit(0)).alias("spent"),
        F.count_distinct("restaurant_id").alias("restaurants"),
        F.min("creation_datetime").alias("first_order"), F.max("creation_datetime").alias("last_order"),
        F.max_by("delivery_address", F.struct("creation_datetime", "id")).alias("last_address"))


def hourly_dispatch_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couriers on shift and orders created per clock hour, with those for cars and card terminals."""
    t = Tables(spark, data_dir)
    start = at_tod(F.col("session_day"), F.col("start_time"))
    end = at_tod(F.col("session_day"), F.coalesce("end_real_time", "end_time"))
    first = F.date_trunc("hour", "start").cast("timestamp_ntz")
    last = F.date_trunc("hour", F.col("end") - F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz")
    on_shift = (
        t.shifts.select("courier_id", "transport", "has_terminal", start.alias("start"), end.alias("end"))
        .filter(F.col("start") < F.col("end"))
        .withColumn("hour", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))))
        .groupBy("hour").agg(
            F.count_distinct("courier_id").alias("couriers"),
            F.count_distinct(F.when(F.col("transport") == "Car", F.col("courier_id"))).alias("car_couriers"),
            F.count_distinct(F.when(F.col("has_terminal"), F.col("courier_id"))).alias("terminal_couriers")))
    created = (
        t.delivery_orders.filter("creation_datetime IS NOT NULL")
        .groupBy(F.date_trunc("hour", "creation_datetime").cast("timestamp_ntz").alias("hour")).agg(
            F.count("*").alias("orders"), F.count_if("is_big_order").alias("big_orders"),
            F.count_if(F.col("method") == CARD).alias("card_orders")))
    return on_shift.join(created, "hour", "full").na.fill(0)


def order_status_history(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every change of status in the order log, with the time from which and until which the status held."""
    changes = lifecycle.accepted_commands(folded_log(Tables(spark, data_dir), rules))
    in_order = Window.partitionBy("order_id").orderBy("ts", "seq")
    return changes.select(
        "seq", "order_id", "kind", F.col("status_before").alias("from_status"), F.col("status_after").alias("to_status"),
        F.col("ts").alias("valid_from"), F.lead("ts").over(in_order).alias("valid_to"))


def courier_offer_responses(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Offers of every courier, how many were taken, refused or timed out, and the mean seconds to an answer."""
    t = Tables(spark, data_dir)
    pending = t.couriers_approvals.select(
        "order_id", "courier_id", F.lit("offer").alias("kind"), F.col("datetime").alias("ts"),
        F.lit(None).cast("bigint").alias("seq"), F.lit(0).alias("from_log"), F.col("datetime").alias("offered"))
    answers = lifecycle.accepted_commands(folded_log(t, rules)).filter(
        F.col("kind").isin("offer", "take", "refuse", "expire")).select(
        "order_id", "courier_id", "kind", "ts", "seq", F.lit(1).alias("from_log"),
        F.when(F.col("kind") == "offer", F.col("ts")).alias("offered"))
    before = Window.partitionBy("order_id", "courier_id").orderBy("from_log", "ts", "seq")
    steps = pending.unionByName(answers).filter("courier_id IS NOT NULL").withColumn(
        "offered", F.last("offered", ignorenulls=True).over(before))
    answered = F.col("kind").isin("take", "refuse")
    return steps.groupBy("courier_id").agg(
        F.count_if(F.col("kind") == "offer").alias("offers"), F.count_if(F.col("kind") == "take").alias("taken"),
        F.count_if(F.col("kind") == "refuse").alias("refused"), F.count_if(F.col("kind") == "expire").alias("expired"),
        F.avg(F.when(answered, _seconds(F.col("offered"), F.col("ts")))).alias("answer_seconds")).filter("offers > 0")


def shift_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each shift was used: deliveries, time on the road and orders carried at once."""
    t = Tables(spark, data_dir)
    return activity.shift_utilisation(t.shifts, t.delivery_orders)


def delivery_tracks(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The courier's track during each delivery and the distance from its last position to the address."""
    t = Tables(spark, data_dir)
    return activity.delivery_tracks(t.delivery_orders, t.shifts, t.courier_pings, rules)


def daily_operations(spark: SparkSession, data_dir: str, out_dir: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The figures of each day after the order log, written as the table ``daily_operations`` under ``out_dir``."""
    path = os.path.join(out_dir or scratch_root(spark, "daily"), "daily_operations")
    orders = lifecycle.orders_after(folded_log(Tables(spark, data_dir), rules))
    activity.daily_operations(orders, rules).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def demand_forecast(spark: SparkSession, data_dir: str, start: _dt.datetime = _dt.datetime(2025, 3, 24)) -> DataFrame:
    """Orders to expect per restaurant and hour of the week from ``start``."""
    return forecast.demand_forecast(Tables(spark, data_dir).delivery_orders, start)
