"""Hand-worked cases for the formulas and guards, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from courierflow.functions.expressions import card_surcharged, haversine_miles, idiv, password_digest
from courierflow.operators import (
    ledger, locations, notifications, settlement,
)

D = dt.datetime
ORDER_COLS = ("id long, restaurant_id long, session_id long, method string, status string, order_price long, "
              "courier_share long, finalize_datetime timestamp_ntz")


def test_settlement_hand_case(spark):
    orders = spark.createDataFrame([
        (1, 7, 1, "Card", "Success", 100050, 20800, D(2024, 1, 22, 0, 0, 0)),
        (2, 7, 1, "Cash", "Success", 50000, 15000, D(2024, 1, 28, 23, 59, 59)),
        (3, 7, 1, "AlreadyPayed", "Success", 70000, 10000, D(2024, 1, 25, 12, 0, 0)),
        (4, 7, 1, "Card", "FailureByRestaurant", 30000, 10400, D(2024, 1, 26, 12, 0, 0)),
        (5, 7, 1, "Cash", "Success", 99900, 10000, D(2024, 1, 29, 0, 0, 0)),
        (6, 7, 1, "Cash", "Delivered", 99900, 10000, None),
    ], ORDER_COLS)
    restaurants = spark.createDataFrame([(7, "Seven"), (8, "Idle")], "id long, name string")
    rows = {r["restaurant_id"]: r.asDict() for r in
            settlement.weekly_settlement(orders, restaurants, dt.date(2024, 1, 29)).collect()}
    r = rows[7]
    assert (r["card_count"], r["card_sum"], r["cash_count"], r["cash_sum"]) == (2, 130050, 1, 50000)
    assert (r["prepaid_count"], r["rejected_count"], r["rejected_sum"]) == (1, 1, 30000)
    assert (r["delivery_sum"], r["order_count"]) == (56200, 4)
    assert (r["terminal_fee"], r["delivery_fee"], r["payout"]) == (26, 562, 1836)
    assert all(rows[8][m] == 0 for m in settlement.SETTLEMENT_COLUMNS)


def test_courier_balances_hand_case(spark):
    orders = spark.createDataFrame([
        (1, 7, 1, "Card", "Success", 100050, 20800, None),
        (2, 7, 1, "Cash", "Success", 50000, 15000, None),
        (3, 7, 1, "AlreadyPayed", "Success", 70000, 10000, None),
        (4, 7, 1, "Card", "FailureByRestaurant", 30000, 10400, None),
        (5, 7, 1, "Cash", "FailureByCourier", 30000, 10400, None),
    ], ORDER_COLS)
    shifts = spark.createDataFrame([(1, 5)], "id long, courier_id long")
    couriers = spark.createDataFrame([(5,), (6,)], "id long")
    got = {r["id"]: (r["salary"], r["cash"], r["term"]) for r in
           ledger.courier_balances(couriers, shifts, orders).collect()}
    assert got == {5: (50200, 50000, 100050), 6: (0, 0, 0)}


def test_scalar_rules(spark):
    df = spark.createDataFrame([(999, "Card", -150), (999, "Cash", 150)], "share long, method string, salary long")
    got = df.select(card_surcharged(F.col("share"), F.col("method")).alias("s"),
                    idiv(F.col("salary"), 100).alias("r")).collect()
    assert [(r["s"], r["r"]) for r in got] == [(1038, -1), (999, 1)]
    # The digest of the password "abc".
    digest = spark.range(1).select(password_digest(F.lit("abc"))).first()[0]
    assert digest == "ungWv48Bz+pBQUDeXa4iI7ADYaOWF3qctBD/YfIAFa0="


def test_distance_hand_case(spark):
    df = spark.createDataFrame([(55.76, 37.60), (55.80, 37.70)], "lat double, lng double")
    got = [round(r[0], 6) for r in df.select(
        haversine_miles(F.lit(55.75), F.lit(37.60), F.col("lat"), F.col("lng"))).collect()]
    assert got == [0.691325, 5.20262]


def test_rating_totals(spark):
    couriers = spark.createDataFrame([(1, 0, 0), (2, 3, 2)], "id long, current_rate_amount long, current_rate_count long")
    ratings = spark.createDataFrame([(1, 1, 10, 5, 4), (2, 1, 11, 3, 3), (3, 1, 10, 1, 1)],
                                    "id long, courier_id long, order_id long, look short, politeness short")
    got = {r["id"]: (r["current_rate_amount"], r["current_rate_count"])
           for r in ledger.courier_rating_totals(couriers, ratings).collect()}
    assert got == {1: (15, 4), 2: (3, 2)}


def test_reset_first_true_flag_only(spark):
    couriers = spark.createDataFrame([(1, False, 10, 20, 30), (2, True, 10, 20, 30)],
                                     "id long, is_deleted boolean, salary long, cash long, term long")
    payouts = spark.createDataFrame([(1, True, "salary"), (2, True, "all")],
                                    "courier_id long, is_valid boolean, target string")
    got = {r["id"]: (r["salary"], r["cash"], r["term"]) for r in ledger.reset_balances(couriers, payouts).collect()}
    assert got == {1: (0, 20, 30), 2: (10, 20, 30)}


def test_latest_position_removal_then_ping(spark):
    schema = "seq long, courier_id long, location struct<lat:double,lng:double>, timestamp long"
    pings = spark.createDataFrame([(1, 1, (1.0, 1.0), 10), (2, 1, (2.0, 2.0), 20), (3, 1, None, 30)], schema)
    assert locations.latest_locations(pings).count() == 0
    more = pings.unionByName(spark.createDataFrame([(4, 1, (4.0, 4.0), 40)], schema))
    assert [tuple(r) for r in locations.latest_locations(more).collect()] == [(1, 4.0, 4.0, 40)]


def test_unread_only_strictly_newer_and_read_twice_is_empty(spark):
    couriers = spark.createDataFrame([(1, D(2025, 1, 1, 12))], "id long, creation_datetime timestamp_ntz")
    msgs = spark.createDataFrame([(1, "a", "x", D(2025, 1, 1, 11)), (2, "b", "y", D(2025, 1, 1, 12)),
                                  (3, "c", "z", D(2025, 1, 1, 13))],
                                 "id long, title string, message string, creation_datetime timestamp_ntz")
    receipts = spark.createDataFrame([], "courier_id long, notific_id long")
    unread = notifications.unread_notifications(couriers, msgs, receipts)
    assert [r["notific_id"] for r in unread.collect()] == [3]
    after = notifications.mark_notifications_read(receipts, unread).select("courier_id", "notific_id")
    assert notifications.unread_notifications(couriers, msgs, after).count() == 0


def test_unread_messages_are_rows_only_at_the_end(spark):
    day = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    couriers = spark.createDataFrame([(c, day(c * 100)) for c in (0, 1, 2, 2, 9)], "id bigint, creation_datetime timestamp_ntz")
    msgs = spark.createDataFrame([(n, f"t{n}", f"m{n}", day(n)) for n in (*range(600), 599)],
                                 "id bigint, title string, message string, creation_datetime timestamp_ntz")
    read = [(c, n) for c in (0, 1, 7) for n in range(0, 600, 7)]
    receipts = spark.createDataFrame(read * 2, "courier_id bigint, notific_id bigint")
    marked = notifications.mark_notifications_read(receipts, notifications.unread_pairs(couriers, msgs, receipts))
    unread = {(c, n) for c in (0, 1, 2) for n in range(c * 100 + 1, 600)} - set(read)
    assert sorted(map(tuple, marked.collect())) == sorted([(*p, False) for p in read] + [(*p, True) for p in unread])
    listed = notifications.unread_notifications(couriers.distinct(), msgs.distinct(), receipts).collect()
    assert sorted(map(tuple, listed)) == sorted((c, n, f"t{n}", f"m{n}") for c, n in unread)
    # No step after the one that makes the pairs may hold them in memory.
    steps = marked.where("is_new")._jdf.queryExecution().optimizedPlan().toString().split("Generate")[0]
    assert "Aggregate" not in steps and "Join" not in steps
