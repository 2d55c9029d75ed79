"""Courier totals as keyed state: what each order credits to its couriers, and the running sums per courier.

The first step keeps the commands and the first rating of an order and folds them again when one arrives, so a late command takes
its place by time and copies change nothing. Only credits that differ from before go on. The second step replaces a courier's
credit of that order by the new one, so a total costs as much as its changes, not as its history.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from courierflow.operators.ledger import order_amounts
from courierflow.rules import Rules
from courierflow.streaming.orders import COMMAND, ORDER, apply_command, command_state, field_names, order_states

#: What an order is worth; it comes from the snapshot or from the command that created the order.
TERMS = "method string, order_price bigint, courier_share bigint"
RATING = "id bigint, courier_id bigint, score bigint"
SENT = "part string, source bigint, version bigint, live boolean, ts bigint, seq bigint, score bigint, status string, " + TERMS
#: One credit: ``source`` is a courier, or for ``part`` pay the shift that the order belongs to. ``version`` grows with each change.
CREDITS = f"order_id bigint, {SENT}"
#: All that is kept of an order, read and written as a whole, since every access from Python costs a round trip.
STATE = (f"first struct<{ORDER}, {TERMS}>, commands array<struct<seq bigint, {COMMAND}, {TERMS}>>, rating struct<{RATING}>, "
         f"sent array<struct<{SENT}>>")
VALUES = "version bigint, live boolean, ts bigint, seq bigint, busy boolean, score bigint, salary bigint, cash bigint, term bigint"
#: Sums of the live credits of a courier; ``credits`` and ``ratings`` count them, ``busy`` is that of the latest take or finalize.
TOTALS = ("courier_id bigint, changes bigint, credits bigint, ratings bigint, score bigint, salary bigint, cash bigint, term bigint, "
          "ts bigint, seq bigint, busy boolean")


class OrderCredits(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.order = handle.getValueState("order", STATE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        first, commands, rating, sent = self.order.get() or (None, (), None, ())
        commands = {seq: command for seq, *command in commands}
        for row in rows:
            if row.rating is not None:
                if rating is None or row.rating["id"] < rating[0]:
                    rating = tuple(row.rating.values())
                continue
            if row.snapshot is not None and first is None:
                first = (*row.snapshot.values(), *row.terms.values())
            commands[row.seq] = (*row.command.values(), *row.created.values())
        now = {(part, source): values for part, source, *values in self._credits(first, commands, rating)}
        before = {(part, source): values for part, source, *values in sent}
        for slot in now.keys() | before.keys():
            old = before.get(slot)
            new = [True, *now[slot]] if slot in now else [False] + [None] * 7
            if old is None or old[1:] != new:
                before[slot] = [old[0] + 1 if old else 1, *new]
                yield Row(*field_names(CREDITS))(key[0], *slot, *before[slot])
        # What was read as rows can only be written as plain tuples.
        self.order.update((first and tuple(first), [(seq, *c) for seq, c in commands.items()], rating and tuple(rating),
                           [(*slot, *c) for slot, c in before.items()]))

    @staticmethod
    def _credits(first: tuple | None, commands: dict, rating: tuple | None) -> Iterator[tuple]:
        """Part, source, ts, seq, score, status, method, price and share of everything the order credits."""
        if rating is not None:
            _, courier, score = rating
            yield "rating", courier, None, None, score, None, None, None, None
        order, terms, paid = None, (None,) * 3, None
        if first is not None:
            order, terms = dict(zip(field_names(ORDER), first)), first[-3:]
        for ts, seq, values in sorted((c[0], seq, c) for seq, c in commands.items()):
            command = dict(zip(field_names(COMMAND), values))
            order, accepted = apply_command(order, command)
            if accepted and command["kind"] == "create":
                terms = values[-3:]
            elif accepted and command["kind"] == "take":
                yield "take", command["courier_id"], ts, seq, None, None, None, None, None
            elif accepted and command["kind"] == "finalize":
                paid = ts, seq, None, order["status"]
        if paid:
            yield "pay", order["session_id"], *paid, *terms

    def close(self) -> None:
        pass


class CourierTotals(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.credits = handle.getMapState("credits", "order_id bigint, part string, source bigint", VALUES)
        self.totals = handle.getValueState("totals", TOTALS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        names, amounts = field_names(VALUES), ("score", "salary", "cash", "term")
        totals = (dict(zip(field_names(TOTALS), self.totals.get())) if self.totals.exists() else
                  dict.fromkeys(field_names(TOTALS), 0) | dict(courier_id=key[0], ts=None, seq=None, busy=None))
        overtaken = False
        for row in rows:
            slot, new = (row.order_id, row.part, row.source), {name: row[name] for name in names}
            known = row.version > 1 and self.credits.containsKey(slot)  # the first version of a credit replaces none
            old = dict(zip(names, self.credits.getValue(slot))) if known else None
            if old and old["version"] >= new["version"]:
                continue
            self.credits.updateValue(slot, tuple(new.values()))
            for credit, sign in ((old, -1), (new, 1)):
                if credit and credit["live"]:
                    totals["credits"] += sign
                    totals["ratings"] += sign * (row.part == "rating")
                    for amount in amounts:
                        totals[amount] += sign * (credit[amount] or 0)
            if old and old["ts"] is not None and (old["ts"], old["seq"]) == (totals["ts"], totals["seq"]):
                overtaken = True
            elif new["ts"] is not None and (totals["ts"] is None or (new["ts"], new["seq"]) > (totals["ts"], totals["seq"])):
                totals |= {name: new[name] for name in ("ts", "seq", "busy")}
        if overtaken:  # the command that decided the busy flag has changed: look for the latest one again
            stamped = [c for c in (dict(zip(names, v)) for v in self.credits.values()) if c["ts"] is not None]
            last = max(stamped, key=lambda c: (c["ts"], c["seq"]), default=dict.fromkeys(names))
            totals |= {name: last[name] for name in ("ts", "seq", "busy")}
        totals["changes"] += 1
        self.totals.update(tuple(totals.values()))
        yield Row(*totals)(*totals.values())

    def close(self) -> None:
        pass


def order_credits(commands: DataFrame, ratings: DataFrame, orders: DataFrame, offers: DataFrame, rules: Rules) -> DataFrame:
    """The stream of :data:`CREDITS` for streams of commands and ratings over the snapshots of orders and pending offers."""
    terms = F.struct("method", "order_price", "courier_share")
    known = order_states(orders, offers).join(orders.select(F.col("id").alias("order_id"), terms.alias("terms")), "order_id")
    command, payload = command_state(rules)
    created = F.struct(*[payload[name].alias(name) for name in field_names(TERMS)])
    told = commands.select("order_id", "seq", command.alias("command"), created.alias("created")).join(known, "order_id", "left")
    rating = F.struct("id", "courier_id", (F.col("look").cast("long") + F.col("politeness")).alias("score"))
    rows = told.unionByName(ratings.select("order_id", rating.alias("rating")), allowMissingColumns=True)
    return rows.groupBy("order_id").transformWithState(
        statefulProcessor=OrderCredits(), outputStructType=CREDITS, outputMode="Append", timeMode="None")


def courier_totals(credits: DataFrame, couriers: DataFrame, shifts: DataFrame, rules: Rules) -> DataFrame:
    """The stream of each courier's new rating counters, balances and busy flag for a stream of :data:`CREDITS`.

    ``changes`` grows with every row of a courier; ``credits`` is 0 once nothing is credited to it any more.
    """
    shift = shifts.select(F.col("id").alias("session_id"), F.col("courier_id").alias("on_shift"))
    pay = F.col("part") == "pay"
    rows = order_amounts(credits, rules).withColumn("session_id", F.when(pay, F.col("source"))).join(shift, "session_id", "left")
    rows = rows.select(
        F.when(pay, F.col("on_shift")).otherwise(F.col("source")).alias("courier_id"), "order_id", "part", "source", "version", "live",
        "ts", "seq", (~pay).alias("busy"), "score", *[F.col(f"{b}_amount").alias(b) for b in ("salary", "cash", "term")])
    sums = rows.where("courier_id IS NOT NULL").groupBy("courier_id").transformWithState(
        statefulProcessor=CourierTotals(), outputStructType=TOTALS, outputMode="Append", timeMode="None")
    stored = couriers.select(F.col("id").alias("courier_id"), F.struct(
        "current_rate_amount", "current_rate_count", "is_in_order", "salary", "cash", "term").alias("stored"))
    return sums.join(stored, "courier_id").select(
        "courier_id", "changes", "credits", (F.col("stored.current_rate_amount") + F.col("score")).alias("current_rate_amount"),
        (F.col("stored.current_rate_count") + 2 * F.col("ratings")).alias("current_rate_count"),
        F.coalesce("busy", "stored.is_in_order").alias("is_in_order"),
        *[(F.col(f"stored.{b}") + F.col(b)).alias(b) for b in ("salary", "cash", "term")])
