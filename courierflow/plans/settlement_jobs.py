"""Weekly settlement jobs: the week before a run date, a backfill of many weeks,
and the statements mailed to restaurants."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from courierflow.operators import settlement
from courierflow.rules import DEFAULT_RULES, Rules
from courierflow.sources.tables import Tables


def weekly_restaurant_settlement(spark: SparkSession, data_dir: str, run_date: _dt.date = _dt.date(2025, 3, 24),
                                 rules: Rules = DEFAULT_RULES, zone: str | None = None) -> DataFrame:
    """Per restaurant: counts and sums of orders finalized in ``[run_date - 7, run_date)``,
    the terminal and delivery fees and the payout."""
    t = Tables(spark, data_dir)
    return settlement.weekly_settlement(t.delivery_orders, t.restaurants, run_date, rules, zone)


def settlement_backfill(spark: SparkSession, data_dir: str,
                        week_starts: tuple[_dt.date, ...] = (_dt.date(2025, 3, 3), _dt.date(2025, 3, 10),
                                                              _dt.date(2025, 3, 17)),
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Settlement of every restaurant for every listed week, in one pass over the orders."""
    t = Tables(spark, data_dir)
    return settlement.settlement_by_week(t.delivery_orders, t.restaurants, list(week_starts), rules)


def settlement_statements(spark: SparkSession, data_dir: str, run_date: _dt.date = _dt.date(2025, 3, 24),
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Statement cells ``(restaurant_id, row, col, text)`` for every restaurant."""
    settled = weekly_restaurant_settlement(spark, data_dir, run_date, rules)
    return settlement.settlement_statement(settled, run_date)
