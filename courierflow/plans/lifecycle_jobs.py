"""Jobs that apply the logs to the snapshots: orders, offers, couriers and shifts,
plus the ledger and feed jobs that read them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.functions.expressions import ts_lit
from courierflow.operators import ledger, lifecycle, locations, notifications, settlement, views
from courierflow.operators.reports import scratch_root
from courierflow.rules import DEFAULT_RULES, Rules
from courierflow.session import ensure_checkpoint_dir
from courierflow.sources import logs
from courierflow.sources.landing import land
from courierflow.sources.tables import Tables

# The snapshot instant of the sample tables and the end of their log span.
SNAPSHOT_AT = _dt.datetime(2025, 3, 27, 18, 0, 0)

APPLY_COLUMNS = (
    "id", "restaurant_id", "session_id", "status", "courier_share", "order_price", "method",
    "take_datetime", "delivery_datetime", "finalize_datetime", "finalize_comment", "creation_datetime",
    "rejected_count",
)


def folded_log(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fold of the order log over the orders and pending offers of the snapshot."""
    return lifecycle.fold_orders(t.delivery_orders, t.couriers_approvals, t.order_commands, rules)


def apply_order_log(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each order's state after the whole command log, with its rejected command count."""
    return lifecycle.orders_after(folded_log(Tables(spark, data_dir), rules)).select(*APPLY_COLUMNS)


def replay_orders(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders rebuilt from the command log alone, starting from no orders and no offers."""
    t = Tables(spark, data_dir)
    folded = lifecycle.fold_orders(None, None, t.order_commands, rules)
    return lifecycle.orders_after(folded).select(*APPLY_COLUMNS)


def ingest_new_orders(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, out_dir: str | None = None) -> DataFrame:
    """Append the orders of valid create commands to a table, and the other payloads with their reason to its
    quarantine; see :mod:`courierflow.sources.landing`. Returns the table."""
    log = Tables(spark, data_dir).order_commands
    return land(logs.ingest_new_orders(log, rules), logs.quarantined_creates(log, rules), out_dir or scratch_root(spark, "new-orders")).rows


def ingest_shift_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the shifts of valid start requests to a table, and the other bodies with their reason to its quarantine.
    Returns the table."""
    log = Tables(spark, data_dir).courier_requests
    return land(logs.ingest_shift_requests(log), logs.quarantined_shift_requests(log), out_dir or scratch_root(spark, "new-shifts")).rows


def offer_expiry_sweep(spark: SparkSession, data_dir: str, as_of: _dt.datetime = SNAPSHOT_AT,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = Tables(spark, data_dir)
    return lifecycle.offer_expiry_sweep(t.couriers_approvals, t.delivery_orders, t.couriers, as_of, rules)


def apply_log_to_couriers(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Busy flags and balances of every courier after the accepted takes and finalizations."""
    t = Tables(spark, data_dir)
    ensure_checkpoint_dir(spark)
    folded = folded_log(t, rules).checkpoint()  # read for the commands and for the orders
    shifts = logs.all_shifts(t.shifts, t.courier_requests)
    accepted = lifecycle.accepted_commands(folded).withColumnRenamed("status_after", "new_status")
    return ledger.courier_effects(t.couriers, accepted, lifecycle.orders_after(folded), shifts, rules)


def sanction_events(t: Tables, as_of: _dt.datetime = SNAPSHOT_AT, rules: Rules = DEFAULT_RULES,
                    folded: DataFrame | None = None):
    """Warnings (sweep at ``as_of``; accepted refusals and expiries of idle couriers) and toggles.

    ``folded`` is the order log if it was folded already.
    """
    folded = folded_log(t, rules) if folded is None else folded
    sweep = lifecycle.offer_expiry_sweep(t.couriers_approvals, t.delivery_orders, t.couriers, as_of, rules)
    sweep_warn = sweep.filter("courier_warned").select("courier_id").distinct().select(
        "courier_id", ts_lit(as_of).alias("ts"), F.lit(0).alias("prio"), F.lit(-1).cast("bigint").alias("seq"))
    idle = t.couriers.filter(~F.col("is_in_order")).select(F.col("id").alias("courier_id"))
    refusals = (
        lifecycle.accepted_commands(folded)
        .filter(F.col("kind").isin("refuse", "expire"))
        .join(idle, "courier_id", "left_semi")
        .select("courier_id", "ts", F.lit(1).alias("prio"), "seq")
    )
    toggles = logs.distinct_events(t.courier_requests.filter(F.col("kind") == "toggle_block")).select(
        "courier_id", "ts", F.lit(1).alias("prio"), "seq")
    return sweep_warn.unionByName(refusals), toggles


def apply_sanctions(spark: SparkSession, data_dir: str, as_of: _dt.datetime = SNAPSHOT_AT,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = Tables(spark, data_dir)
    warnings, toggles = sanction_events(t, as_of, rules)
    return lifecycle.apply_sanctions(t.couriers, warnings, toggles)


def close_sessions(spark: SparkSession, data_dir: str,
                   as_of: _dt.datetime = _dt.datetime(2025, 3, 30, 23, 45, 0)) -> DataFrame:
    t = Tables(spark, data_dir)
    shifts = logs.all_shifts(t.shifts, t.courier_requests)
    ends = logs.distinct_events(t.courier_requests.filter(F.col("kind") == "end_shift"))
    return lifecycle.close_sessions(shifts, ends, as_of)


# --- ledger -------------------------------------------------------------------------------------

def courier_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.courier_rating_totals(t.couriers, t.courier_rating)


def ingest_ratings(spark: SparkSession, data_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """Ratings table after adding every submitted rating, first rating per order only."""
    t = Tables(spark, data_dir)
    return ledger.ingest_ratings(existing, t.courier_rating)


def courier_balances(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.courier_balances(t.couriers, t.shifts, t.delivery_orders, rules)


def reset_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ledger.reset_balances(t.couriers, logs.payout_requests(t.courier_requests))


def balances_since_payout(spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = Tables(spark, data_dir)
    orders = lifecycle.orders_after(folded_log(t, rules))
    shifts = logs.all_shifts(t.shifts, t.courier_requests)
    return ledger.balances_since_payout(t.couriers, shifts, orders, logs.payout_requests(t.courier_requests), rules)


def settlement_after_log(spark: SparkSession, data_dir: str, run_date: _dt.date = _dt.date(2025, 3, 31),
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Settlement of the last week of the span over the orders after the log."""
    t = Tables(spark, data_dir)
    orders = lifecycle.orders_after(folded_log(t, rules))
    return settlement.weekly_settlement(orders, t.restaurants, run_date, rules)


# --- feeds --------------------------------------------------------------------------------------

def latest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return locations.latest_locations(t.courier_pings, t.courier_requests)


def unread_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return notifications.unread_notifications(t.couriers, t.notifications, t.notifications_to_couriers)


def mark_notifications_read(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    unread = notifications.unread_pairs(t.couriers, t.notifications, t.notifications_to_couriers)
    return notifications.mark_notifications_read(t.notifications_to_couriers, unread)


def restaurant_board_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders of every restaurant with the current position of each order's courier."""
    t = Tables(spark, data_dir)
    rows = views.restaurant_live_orders(views.restaurant_orders(t.delivery_orders, t.shifts, t.couriers, sort=False))
    loc = locations.latest_locations(t.courier_pings, t.courier_requests)
    return views.board_with_locations(rows, loc).select(
        "order_id", "restaurant_id", "status", "courier_id", "courier_lat", "courier_lng", "position_timestamp")


def courier_board_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The office roster with each courier's current position."""
    t = Tables(spark, data_dir)
    roster = views.courier_roster(t.couriers, t.shifts, t.delivery_orders)
    loc = locations.latest_locations(t.courier_pings, t.courier_requests)
    return views.board_with_locations(roster, loc).select(
        "courier_id", "session_id", "order_id", "is_in_session", "courier_lat", "courier_lng", "position_timestamp")
