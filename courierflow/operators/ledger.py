"""Courier money and ratings: running rating counters, balances from finished
orders, payout resets, and balances rebuilt from history.

Every total is a grouped aggregate with a map-side partial step, so a courier
or restaurant that holds a large share of the rows is combined before the
shuffle. Couriers are joined last, from the couriers side, so that every
courier gets a row and unknown ids are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.operators.views import first_ratings
from courierflow.rules import CARD, CASH, DEFAULT_RULES, FAILURE_BY_RESTAURANT, SUCCESS, Rules

def _zero() -> Column:
    return F.lit(0).cast("long")


def courier_rating_totals(couriers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each first rating of an order adds look + politeness to the sum and 2 to the count
    (one per score). Scores outside 1..5 count as given."""
    per_courier = first_ratings(ratings).groupBy("courier_id").agg(
        F.sum(F.col("look").cast("long") + F.col("politeness").cast("long")).alias("amount"),
        (F.count("*") * 2).alias("count"),
    )
    return (
        couriers.select("id", "current_rate_amount", "current_rate_count")
        .join(per_courier.withColumnRenamed("courier_id", "id"), "id", "left")
        .select(
            "id",
            (F.col("current_rate_amount") + F.coalesce("amount", _zero())).alias("current_rate_amount"),
            (F.col("current_rate_count") + F.coalesce("count", _zero())).alias("current_rate_count"),
        )
    )


def order_amounts(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per-order money for the courier: salary for Success and FailureByRestaurant
    (share minus the flat fee, possibly negative); cash or card takings for Success only."""
    status, method, price = F.col("status"), F.col("method"), F.col("order_price")
    paid = status.isin(SUCCESS, FAILURE_BY_RESTAURANT)
    return orders.select(
        "*",
        F.when(paid, F.col("courier_share") - rules.courier_flat_fee).otherwise(_zero()).alias("salary_amount"),
        F.when((status == SUCCESS) & (method == CASH), price).otherwise(_zero()).alias("cash_amount"),
        F.when((status == SUCCESS) & (method == CARD), price).otherwise(_zero()).alias("term_amount"),
    )


def _credited(orders: DataFrame, shifts: DataFrame, rules: Rules) -> DataFrame:
    s = shifts.select(F.col("id").alias("session_id"), "courier_id")
    return order_amounts(orders, rules).join(s, "session_id")


def courier_balances(couriers: DataFrame, shifts: DataFrame, orders: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Balances rebuilt from zero out of the finished orders of each courier's shifts."""
    per_courier = _credited(orders, shifts, rules).groupBy("courier_id").agg(
        F.sum("salary_amount").alias("salary"), F.sum("cash_amount").alias("cash"),
        F.sum("term_amount").alias("term"),
    )
    return couriers.select("id").join(per_courier.withColumnRenamed("courier_id", "id"), "id", "left").select(
        "id", *[F.coalesce(c, _zero()).alias(c) for c in ("salary", "cash", "term")])


def _zeroes(target: Column, balance: str) -> Column:
    """Whether a payout with this first-true flag zeroes ``balance``."""
    names = {"salary": ("all", "salary"), "term": ("all", "card"), "cash": ("all", "cash")}[balance]
    return target.isin(*names)


def reset_balances(couriers: DataFrame, payouts: DataFrame) -> DataFrame:
    """Zero the balances chosen by each payout for undeleted couriers. ``payouts`` comes
    from :func:`courierflow.sources.logs.payout_requests`; unparsable bodies are ignored."""
    valid = payouts.filter(F.col("is_valid") & F.col("target").isNotNull())
    per_courier = valid.groupBy(F.col("courier_id").alias("id")).agg(
        *[F.max(_zeroes(F.col("target"), b)).alias(f"zero_{b}") for b in ("salary", "cash", "term")])
    joined = couriers.select("id", "is_deleted", "salary", "cash", "term").join(per_courier, "id", "left")
    return joined.select(
        "id",
        *[F.when(~F.col("is_deleted") & F.coalesce(F.col(f"zero_{b}"), F.lit(False)), _zero()).otherwise(F.col(b)).alias(b)
          for b in ("salary", "cash", "term")],
    )


def last_resets(couriers: DataFrame, payouts: DataFrame) -> DataFrame:
    """When each balance of an undeleted courier was last paid out."""
    live = couriers.filter(~F.col("is_deleted")).select(F.col("id").alias("courier_id"))
    return (
        payouts.filter(F.col("is_valid") & F.col("target").isNotNull())
        .join(live, "courier_id", "left_semi")
        .groupBy("courier_id")
        .agg(*[F.max(F.when(_zeroes(F.col("target"), b), F.col("ts"))).alias(f"reset_{b}")
               for b in ("salary", "cash", "term")])
    )


def balances_since_payout(couriers: DataFrame, shifts: DataFrame, orders: DataFrame, payouts: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each balance is the sum of the courier's per-order amounts finalized strictly after
    that balance's own last reset, or all of them when it was never reset."""
    resets = last_resets(couriers, payouts)
    credited = _credited(orders.filter(F.col("finalize_datetime").isNotNull()), shifts, rules)
    after = credited.join(resets, "courier_id", "left")

    def since(balance: str, amount: str) -> Column:
        reset = F.col(f"reset_{balance}")
        return F.sum(F.when(reset.isNull() | (F.col("finalize_datetime") > reset), F.col(amount)).otherwise(_zero()))

    per_courier = after.groupBy("courier_id").agg(
        since("salary", "salary_amount").alias("salary"), since("cash", "cash_amount").alias("cash"),
        since("term", "term_amount").alias("term"),
    )
    return couriers.select(F.col("id").alias("courier_id")).join(per_courier, "courier_id", "left").select(
        "courier_id", *[F.coalesce(c, _zero()).alias(c) for c in ("salary", "cash", "term")])


def courier_effects(couriers: DataFrame, accepted: DataFrame, orders_after: DataFrame, shifts: DataFrame,
                    rules: Rules = DEFAULT_RULES, payouts: DataFrame | None = None) -> DataFrame:
    """Courier side of the accepted order commands: busy flag and balances.

    A take makes its courier busy; a finalize frees the courier of the order's shift
    and pays it: salary for Success and FailureByRestaurant, takings for Success.
    The last take or finalize of a courier (by ts, seq) decides the busy flag.
    ``accepted`` holds accepted commands (seq, ts, order_id, kind, courier_id, new_status).
    With ``payouts`` a balance is what was earned strictly after its last payout; one that was never
    paid out keeps its stored value too.
    """
    takes = accepted.filter(F.col("kind") == "take").select(
        "courier_id", "seq", "ts", F.lit(True).alias("busy"), _zero().alias("salary_amount"),
        _zero().alias("cash_amount"), _zero().alias("term_amount"))
    fin = accepted.filter(F.col("kind") == "finalize").select("seq", "ts", "order_id", F.col("new_status").alias("status"))
    o = orders_after.select(F.col("id").alias("order_id"), "session_id", "method", "order_price", "courier_share")
    s = shifts.select(F.col("id").alias("session_id"), "courier_id")
    paid = order_amounts(fin.join(o, "order_id").join(s, "session_id"), rules).select(
        "courier_id", "seq", "ts", F.lit(False).alias("busy"), "salary_amount", "cash_amount", "term_amount")
    events = takes.unionByName(paid)
    balances = ("salary", "cash", "term")
    stored = couriers.select("id", "is_in_order", *balances)
    if payouts is None:
        last = stored.select("id", *[F.lit(None).cast("timestamp_ntz").alias(f"reset_{b}") for b in balances])
    else:
        last = last_resets(couriers, payouts).withColumnRenamed("courier_id", "id")
    per_courier = events.withColumnRenamed("courier_id", "id").join(last, "id", "left").groupBy("id").agg(
        F.max_by("busy", F.struct("ts", "seq")).alias("busy"),
        *[F.sum(F.when(F.col(f"reset_{b}").isNull() | (F.col("ts") > F.col(f"reset_{b}")), F.col(f"{b}_amount"))
                .otherwise(_zero())).alias(f"d_{b}") for b in balances])
    kept = stored.join(per_courier, "id", "left").join(last, "id", "left")
    return kept.select(
        "id", F.coalesce("busy", "is_in_order").alias("is_in_order"),
        *[(F.when(F.col(f"reset_{b}").isNull(), F.col(b)).otherwise(_zero()) + F.coalesce(f"d_{b}", _zero())).alias(b)
          for b in balances])


def ingest_ratings(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Ratings after adding ``new``: a rating is kept only when no earlier one (lower id)
    exists for its order, in the table or in the batch. Returns one row per order
    ``(order_id, id, courier_id, look, politeness)``; ingesting the result again adds nothing."""
    cols = ["order_id", "id", "courier_id", "look", "politeness"]
    candidates = first_ratings(new).select(*cols)
    if existing is None:
        return candidates
    kept_old = first_ratings(existing).select(*cols)
    fresh = candidates.join(kept_old.select("order_id"), "order_id", "left_anti")
    return kept_old.unionByName(fresh)


def dropped_ratings(existing: DataFrame | None, new: DataFrame) -> DataFrame:
    """Submitted ratings that were not kept: repeats for an order that already has one."""
    kept = ingest_ratings(existing, new).select("id")
    return new.join(kept, "id", "left_anti")
