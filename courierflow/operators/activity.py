"""What couriers do during their shifts, and what the service does each day.

Overlaps and tracks come from running sums over one sort per shift or courier, never from comparing pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.functions.expressions import at_tod, haversine_metres, ts_lit
from courierflow.operators.ledger import order_amounts
from courierflow.rules import DEFAULT_RULES, FAILURE_BY_COURIER, FAILURE_BY_RESTAURANT, SUCCESS, Rules


# Positions that one task of the delivery tracks sorts, on average.
POSITIONS_PER_TASK = 500_000


def _micros(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end)


def shift_utilisation(shifts: DataFrame, orders: DataFrame) -> DataFrame:
    """Length of every shift, deliveries made, time on the road within its hours, and the most orders carried at once.

    A trip lasts from pick-up to delivery; one that takes no time counts as a delivery only. Trips that overlap count once as time
    on the road. A shift that ends before it starts has no length.
    """
    hours = shifts.select(
        F.col("id").alias("session_id"), "courier_id", "session_day", at_tod(F.col("session_day"), F.col("start_time")).alias("begins"),
        at_tod(F.col("session_day"), F.coalesce("end_real_time", "end_time")).alias("ends"))
    take, delivery = F.col("take_datetime"), F.col("delivery_datetime")

    def event(at: Column, change: int) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"))

    events = orders.where("take_datetime IS NOT NULL AND delivery_datetime IS NOT NULL").select("session_id", F.explode(
        F.when(take < delivery, F.array(event(take, 1), event(delivery, -1))).otherwise(F.array(event(take, 0)))).alias("e"))
    # Ends come before starts of the same moment, so trips that only touch don't overlap.
    in_time = Window.partitionBy("session_id").orderBy("e.at", "e.change")
    steps = events.join(hours.select("session_id", "begins", "ends"), "session_id").withColumns({
        "carried": F.sum("e.change").over(in_time.rowsBetween(Window.unboundedPreceding, 0)), "until": F.lead("e.at").over(in_time)})
    busy = _micros(F.greatest("e.at", "begins"), F.least("until", "ends"))
    used = steps.groupBy("session_id").agg(
        F.count_if(F.col("e.change") >= 0).alias("deliveries"), F.max("carried").alias("most_at_once"),
        F.sum(F.when((F.col("carried") > 0) & (busy > 0), busy).otherwise(0)).alias("busy"))
    return hours.join(used, "session_id", "left").select(
        "session_id", "courier_id", "session_day",
        F.greatest(F.timestamp_diff("SECOND", F.col("begins"), F.col("ends")), F.lit(0)).alias("shift_seconds"),
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"), (F.coalesce("busy", F.lit(0)) / 1_000_000).alias("busy_seconds"),
        F.coalesce("most_at_once", F.lit(0)).alias("most_at_once"))


def delivery_tracks(orders: DataFrame, shifts: DataFrame, pings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The courier's positions during each delivery, the length of the line through them, and how far from the address the courier
    was last seen.

    Pick-ups and deliveries are placed among the courier's positions by time. The difference of two running sums then gives the
    figures of a delivery, so several at once cost no more than one. The number of tasks follows the number of positions, so that
    the memory of one does not grow with them.
    """
    epoch = ts_lit("1970-01-01 00:00:00")
    lat, lng = F.col("location.lat"), F.col("location.lng")
    seen = pings.where(lat.isNotNull() & lng.isNotNull() & ~((lat == 0) & (lng == 0))).select(
        "courier_id", (F.col("timestamp") * 1_000_000).alias("at"), F.lit(1).alias("place"), "seq",
        F.struct("seq", "timestamp", lat.alias("lat"), lng.alias("lng")).alias("ping"))
    trips = orders.where("take_datetime IS NOT NULL AND delivery_datetime IS NOT NULL").join(
        shifts.select(F.col("id").alias("session_id"), "courier_id"), "session_id")
    # A pick-up stands before positions of the same moment, a delivery after them.
    ends = [F.struct(_micros(epoch, t).alias("at"), F.lit(place).alias("place")) for t, place in (("take_datetime", 0), ("delivery_datetime", 2))]
    marks = trips.select("courier_id", F.col("id").alias("order_id"), "address_lat", "address_lng", F.explode(F.array(*ends)).alias("e"))
    rows = seen.unionByName(marks.select("courier_id", "order_id", "address_lat", "address_lng", "e.*"), allowMissingColumns=True)
    tasks = max(int(pings.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + pings.count() // POSITIONS_PER_TASK)
    rows = rows.repartition(tasks, "courier_id")

    in_time = Window.partitionBy("courier_id").orderBy("at", "place", "seq")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("before", F.last("ping", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1)))
    is_new = F.col("ping").isNotNull() & ~F.col("ping.seq").eqNullSafe(F.col("before.seq"))  # copies follow each other
    leg = haversine_metres(F.col("before.lat"), F.col("before.lng"), F.col("ping.lat"), F.col("ping.lng"), rules)
    rows = rows.withColumns({
        "count": F.count_if(is_new).over(so_far), "line": F.sum(F.when(is_new, F.coalesce(leg, F.lit(0.0))).otherwise(0.0)).over(so_far)})
    backwards = Window.partitionBy("courier_id").orderBy(F.desc("at"), F.desc("place"), F.desc("seq"))
    rows = rows.withColumn("next_line", F.last(F.when(F.col("ping").isNotNull(), F.col("line")), ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, 0)))

    picked, done = F.col("place") == 0, F.col("place") == 2
    tracks = rows.where("place != 1").groupBy("order_id", "courier_id").agg(
        (F.max(F.when(done, F.col("count"))) - F.max(F.when(picked, F.col("count")))).alias("positions"),
        (F.max(F.when(done, F.col("line"))) - F.max(F.when(picked, F.col("next_line")))).alias("metres"),
        F.max(F.when(done, F.struct("before.timestamp", "before.lat", "before.lng", "address_lat", "address_lng"))).alias("last"))
    return tracks.select(
        "order_id", "courier_id", F.greatest("positions", F.lit(0)).alias("positions"),
        F.when(F.col("positions") > 1, F.col("metres")).otherwise(0.0).alias("metres"), F.col("last.timestamp").alias("last_timestamp"),
        haversine_metres(F.col("last.lat"), F.col("last.lng"), F.col("last.address_lat"), F.col("last.address_lng"), rules).alias("address_metres"))


def daily_operations(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders created and finished, turnover, courier pay and orders still open at midnight, for every day with any of them."""
    created, finished = F.to_date("creation_datetime"), F.to_date("finalize_datetime")
    outlives_day = created.isNotNull() & (finished.isNull() | (finished > created))

    def event(day: Column, is_new: bool, still_open: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(is_new).alias("is_new"), F.when(outlives_day, still_open).otherwise(0).alias("opened"))

    rows = order_amounts(orders, rules).select(
        "restaurant_id", "status", "order_price", "salary_amount",
        F.explode(F.array(event(created, True, F.lit(1)), event(finished, False, F.lit(-1)))).alias("e")).where("e.day IS NOT NULL")
    is_new = F.col("e.is_new")

    def ended(status: str) -> Column:
        return ~is_new & (F.col("status") == status)

    days = rows.groupBy("e.day").agg(
        F.count_if(is_new).alias("created"), F.count_distinct(F.when(is_new, F.col("restaurant_id"))).alias("restaurants"),
        F.count_if(ended(SUCCESS)).alias("successful"), F.count_if(ended(FAILURE_BY_RESTAURANT)).alias("restaurant_failures"),
        F.count_if(ended(FAILURE_BY_COURIER)).alias("courier_failures"),
        F.coalesce(F.sum(F.when(ended(SUCCESS), F.col("order_price"))), F.lit(0)).alias("turnover"),
        F.coalesce(F.sum(F.when(~is_new, F.col("salary_amount"))), F.lit(0)).alias("courier_pay"), F.sum("e.opened").alias("opened"))
    # One row per day is left, so a single task can run through them.
    return days.withColumn("open_orders", F.sum("opened").over(Window.orderBy("day"))).drop("opened")
