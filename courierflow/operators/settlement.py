"""Weekly settlement with restaurants.

Rather than one query per restaurant and measure, one scan of the orders feeds
one conditional aggregate (partial on the map side, so a restaurant with a large
share of the orders does not overload one task), and restaurants are joined
afterwards so that idle and deleted ones still get a row of zeros.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.functions.expressions import date_lit, idiv, is_final
from courierflow.rules import (
    ALREADY_PAYED, CARD, CASH, DEFAULT_RULES, FAILURE_BY_RESTAURANT, Rules,
)

MEASURES = (
    "card_count", "card_sum", "cash_count", "cash_sum", "prepaid_count",
    "rejected_count", "rejected_sum", "delivery_sum",
)
SETTLEMENT_COLUMNS = MEASURES + ("order_count", "terminal_fee", "delivery_fee", "payout")


def _measure_exprs() -> list[Column]:
    method, price = F.col("method"), F.col("order_price")
    rejected = F.col("status") == FAILURE_BY_RESTAURANT
    zero = F.lit(0).cast("long")
    return [
        F.count_if(method == CARD).cast("long").alias("card_count"),
        F.coalesce(F.sum(F.when(method == CARD, price)), zero).alias("card_sum"),
        F.count_if(method == CASH).cast("long").alias("cash_count"),
        F.coalesce(F.sum(F.when(method == CASH, price)), zero).alias("cash_sum"),
        F.count_if(method == ALREADY_PAYED).cast("long").alias("prepaid_count"),
        F.count_if(rejected).cast("long").alias("rejected_count"),
        F.coalesce(F.sum(F.when(rejected, price)), zero).alias("rejected_sum"),
        F.coalesce(F.sum("courier_share"), zero).alias("delivery_sum"),
    ]


def counted_orders(orders: DataFrame, week_start: Column | _dt.date, week_end: Column | _dt.date,
                   zone: str | None = None) -> DataFrame:
    """Finished orders finalized in ``[week_start, week_end)`` with a restaurant id.

    ``zone`` names the zone the finalize time should be read in; stored times are UTC.
    """
    start = week_start if isinstance(week_start, Column) else date_lit(week_start)
    end = week_end if isinstance(week_end, Column) else date_lit(week_end)
    fin = F.col("finalize_datetime")
    if zone:
        fin = F.convert_timezone(F.lit("UTC"), F.lit(zone), fin)
    return orders.filter(
        is_final(F.col("status"))
        & F.col("restaurant_id").isNotNull()
        & (fin >= start.cast("timestamp_ntz"))
        & (fin < end.cast("timestamp_ntz"))
    )


def restaurant_weekly_totals(orders: DataFrame, restaurants: DataFrame, run_date: _dt.date,
                             zone: str | None = None) -> DataFrame:
    """Eight measures per restaurant over orders finalized in the week before ``run_date``."""
    week_start = run_date - _dt.timedelta(days=7)
    per_restaurant = (
        counted_orders(orders, week_start, run_date, zone)
        .groupBy("restaurant_id")
        .agg(*_measure_exprs())
    )
    rest = restaurants.select(F.col("id").alias("restaurant_id"), "name")
    joined = rest.join(per_restaurant, "restaurant_id", "left")
    return joined.select(
        "restaurant_id", "name",
        *[F.coalesce(F.col(m), F.lit(0).cast("long")).alias(m) for m in MEASURES],
    )


def restaurant_settlement(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add order count and the three whole-rouble amounts, keeping the order of the
    truncating divisions: fee = card_sum * 2 div 10000, delivery fee = delivery_sum div 100,
    payout = (delivery_sum + card_sum * 98 div 100) div 100."""
    card_sum, delivery_sum = F.col("card_sum"), F.col("delivery_sum")
    return totals.withColumns({
        "order_count": F.col("card_count") + F.col("cash_count") + F.col("prepaid_count"),
        "terminal_fee": idiv(card_sum * rules.terminal_fee_num, rules.terminal_fee_den),
        "delivery_fee": idiv(delivery_sum, 100),
        "payout": idiv(delivery_sum + idiv(card_sum * rules.card_payout_percent, 100), 100),
    })


def weekly_settlement(orders: DataFrame, restaurants: DataFrame, run_date: _dt.date,
                      rules: Rules = DEFAULT_RULES, zone: str | None = None) -> DataFrame:
    """Settlement of every restaurant for the week ``[run_date - 7, run_date)``."""
    out = restaurant_settlement(restaurant_weekly_totals(orders, restaurants, run_date, zone), rules)
    return out.select("restaurant_id", "name", *SETTLEMENT_COLUMNS)


def settlement_by_week(orders: DataFrame, restaurants: DataFrame | None, week_starts: list[_dt.date] | None,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Settlement figures for many Monday-to-Monday weeks in one pass.

    Each counted order falls in exactly one week (``date_trunc('week')`` is Monday),
    so one aggregate keyed by (restaurant, week) serves all weeks at once. With
    ``restaurants`` and ``week_starts`` given, every restaurant gets a row for every
    week, zeros when idle; otherwise only (restaurant, week) pairs with orders appear.
    """
    week = F.to_date(F.date_trunc("week", F.col("finalize_datetime")))
    counted = orders.filter(
        is_final(F.col("status")) & F.col("restaurant_id").isNotNull() & F.col("finalize_datetime").isNotNull()
    ).withColumn("week_start", week)
    if week_starts is not None:
        counted = counted.filter(F.col("week_start").isin([date_lit(w) for w in week_starts]))
    agg = counted.groupBy("restaurant_id", "week_start").agg(*_measure_exprs())
    if restaurants is not None and week_starts is not None:
        grid = restaurants.select(
            F.col("id").alias("restaurant_id"),
            F.explode(F.array(*[date_lit(w) for w in week_starts])).alias("week_start"),
        )
        agg = grid.join(agg, ["restaurant_id", "week_start"], "left").select(
            "restaurant_id", "week_start",
            *[F.coalesce(F.col(m), F.lit(0).cast("long")).alias(m) for m in MEASURES],
        )
    return restaurant_settlement(agg, rules).select("restaurant_id", "week_start", *SETTLEMENT_COLUMNS)


# Row labels of the statement, top to bottom.
STATEMENT_LINES = (
    ("Orders paid by card", "card_count", "card_sum"),
    ("Orders paid in cash", "cash_count", "cash_sum"),
    ("Prepaid orders", "prepaid_count", None),
    ("Orders rejected by the restaurant", "rejected_count", "rejected_sum"),
    ("Total orders", "order_count", None),
    ("Delivery charges", None, "delivery_sum"),
    ("Terminal fee", None, "terminal_fee"),
)
SUMMARY_HEADER = ("Card", "Cash", "No payment", "Rejected", "Delivery", "Terminal fee", "Payout")


def _roubles_with_kopecks(col: Column) -> Column:
    """Kopecks as ``R.KK`` roubles: statement sums keep their kopecks."""
    return F.format_string("%d.%02d", idiv(col, 100), F.abs(col % 100))


def settlement_statement(settlement: DataFrame, run_date: _dt.date) -> DataFrame:
    """Lay each restaurant's settlement out as statement cells ``(restaurant_id, row, col, text)``.

    Rows: a title, the period, seven labelled lines with a count and an amount, a
    seven-column summary header and its figures, and the payout total. Whole-rouble
    fees are printed as integers; sums keep kopecks.
    """
    start = run_date - _dt.timedelta(days=7)
    end = run_date - _dt.timedelta(days=1)
    cells = [
        F.struct(F.lit(1).alias("row"), F.lit(1).alias("col"),
                 F.format_string("Settlement statement: %s", F.col("name")).alias("text")),
        F.struct(F.lit(2).alias("row"), F.lit(1).alias("col"),
                 F.lit(f"Period {start.isoformat()} to {end.isoformat()}").alias("text")),
    ]
    for i, (label, count_col, sum_col) in enumerate(STATEMENT_LINES):
        r = 3 + i
        cells.append(F.struct(F.lit(r).alias("row"), F.lit(1).alias("col"), F.lit(label).alias("text")))
        if count_col:
            cells.append(F.struct(F.lit(r).alias("row"), F.lit(2).alias("col"),
                                  F.col(count_col).cast("string").alias("text")))
        if sum_col:
            amount = (F.col(sum_col).cast("string") if sum_col == "terminal_fee"
                      else _roubles_with_kopecks(F.col(sum_col)))
            cells.append(F.struct(F.lit(r).alias("row"), F.lit(3).alias("col"), amount.alias("text")))
    header_row = 3 + len(STATEMENT_LINES)
    for j, title in enumerate(SUMMARY_HEADER):
        cells.append(F.struct(F.lit(header_row).alias("row"), F.lit(j + 1).alias("col"), F.lit(title).alias("text")))
    figures = [
        _roubles_with_kopecks(F.col("card_sum")), _roubles_with_kopecks(F.col("cash_sum")),
        F.col("prepaid_count").cast("string"), _roubles_with_kopecks(F.col("rejected_sum")),
        F.col("delivery_fee").cast("string"), F.col("terminal_fee").cast("string"),
        F.col("payout").cast("string"),
    ]
    for j, fig in enumerate(figures):
        cells.append(F.struct(F.lit(header_row + 1).alias("row"), F.lit(j + 1).alias("col"), fig.alias("text")))
    cells.append(F.struct(F.lit(header_row + 2).alias("row"), F.lit(1).alias("col"), F.lit("Total payout").alias("text")))
    cells.append(F.struct(F.lit(header_row + 2).alias("row"), F.lit(7).alias("col"),
                          F.col("payout").cast("string").alias("text")))
    return settlement.select("restaurant_id", F.inline(F.array(*cells)))
