"""The order lifecycle as keyed state: one processor applies each order's commands as the watermark passes them.

Commands wait in the state of their order until the watermark reaches their time, and are then applied by time and ``seq`` with
the rules of the batch fold in :mod:`courierflow.operators.lifecycle`. An order's state begins with its snapshot row, which comes
with the first command, so only orders that receive commands take up room. Offers that are still unanswered after their deadline
are reported. An order has one timer, for whatever is due next, and its state is read and written as a whole, together with those of
neighbouring orders (:mod:`courierflow.streaming.blocks`). Times are microseconds since 1970.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from courierflow.functions.expressions import ts_lit
from courierflow.rules import (
    COMMAND_KINDS, COOKING, COURIER_CONFIRMATION, COURIER_FINDING, DELIVERED, DELIVERING, FAILURE_BY_COURIER,
    FAILURE_BY_RESTAURANT, FINAL_STATUSES, READY_FOR_DELIVERY, SUCCESS, Rules,
)
from courierflow.sources.logs import decode_order_payload
from courierflow.streaming.blocks import Blocks, by_block

COMMAND = ("ts bigint, kind string, courier_id bigint, session_id bigint, is_success boolean, courier_fault boolean, "
           "comment string, valid boolean")
#: Orders as the processor keeps them; ``changes`` counts the applied commands and ``pending`` holds couriers with an offer.
ORDER = ("status string, session_id bigint, take bigint, delivery bigint, finalize bigint, finalize_comment string, "
         "changes bigint, pending array<bigint>")
#: An offer made by a command and not answered yet, by the ``seq`` of that command.
OFFER = "courier_id bigint, session_id bigint, ts bigint"
#: All that is kept of an order; ``alarm`` is its timer in milliseconds.
STATE = (f"state struct<{ORDER}>, waiting array<struct<seq bigint, {COMMAND}>>, offers array<struct<seq bigint, {OFFER}>>, "
         "alarm bigint")
#: What comes out: an order after a command, or an offer that ran out (``event`` is ``timeout``).
EVENTS = ("order_id bigint, event string, seq bigint, ts bigint, courier_id bigint, accepted boolean, status string, session_id bigint, "
          "take bigint, delivery bigint, finalize bigint, finalize_comment string, changes bigint, watermark bigint")

#: The status each command needs and leads to; offers, answers, creates and finalizes have rules of their own.
STEPS = {"ready": (COOKING, READY_FOR_DELIVERY), "pick": (READY_FOR_DELIVERY, DELIVERING), "deliver": (DELIVERING, DELIVERED)}


def field_names(schema: str) -> list[str]:
    """The names in a schema written as text."""
    return [field.split()[0] for field in schema.split(", ")]


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a timestamp without a zone."""
    return F.timestamp_diff("MICROSECOND", ts_lit("1970-01-01 00:00:00"), F.col(ts) if isinstance(ts, str) else ts)


def from_micros(value: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(value), ts_lit("1970-01-01 00:00:00"))


def apply_command(order: dict | None, c: dict) -> tuple[dict | None, bool]:
    """An order after a command, and whether the command was accepted. ``order`` is None while it is unknown."""
    kind = c["kind"]
    if kind == "create":
        if order or not c["valid"]:
            return order, False
        return dict(status=COURIER_FINDING, session_id=None, take=None, delivery=None, finalize=None, finalize_comment=None,
                    changes=0, pending=[]), True
    if order is None or kind not in COMMAND_KINDS:
        return order, False
    status, after = order["status"], dict(order)
    if kind == "offer" and status == COURIER_FINDING:
        after |= dict(status=COURIER_CONFIRMATION, session_id=c["session_id"],
                      pending=[p for p in order["pending"] if p != c["courier_id"]] + [c["courier_id"]])
    elif kind in ("take", "refuse", "expire") and status == COURIER_CONFIRMATION and c["courier_id"] in order["pending"]:
        after |= dict(status=COOKING if kind == "take" else COURIER_FINDING, pending=[p for p in order["pending"] if p != c["courier_id"]])
        if kind == "take":
            after["take"] = c["ts"]
    elif kind in STEPS and status == STEPS[kind][0]:
        after["status"] = STEPS[kind][1]
        after |= {"pick": {"take": c["ts"]}, "deliver": {"delivery": c["ts"]}}.get(kind, {})
    elif kind == "finalize" and status not in FINAL_STATUSES and (not c["is_success"] or status == DELIVERED):
        failed = FAILURE_BY_COURIER if c["courier_fault"] else FAILURE_BY_RESTAURANT
        after |= dict(status=SUCCESS if c["is_success"] else failed, finalize=c["ts"], finalize_comment=c["comment"])
    else:
        return order, False
    return after, True


class OrderLifecycle(StatefulProcessor):
    def __init__(self, timeout_seconds: int):
        self.timeout = timeout_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.order = handle.getValueState("order", STATE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        kept = self.order.get()
        state, waiting, offers, alarm = kept or (None, (), (), None)
        waiting = {seq: command for seq, *command in waiting}
        for row in rows:
            if kept is None and not waiting and row.snapshot is not None:
                state = tuple(row.snapshot.values())
            # A copy of a command has the same seq and replaces it.
            waiting[row.seq] = tuple(row.command.values())
        self._keep(state, waiting, {seq: offer for seq, *offer in offers}, alarm)
        return iter(())

    def _keep(self, state: tuple | None, waiting: dict, offers: dict, alarm: int | None, now: int = 0) -> None:
        """Store an order and set its timer to the next command or deadline after ``now``.

        A timer fires once the watermark is past its millisecond; commands are due when it reaches theirs.
        """
        due = [command[0] for command in waiting.values()] + [ts + self.timeout + 1000 for *_, ts in offers.values()]
        following = max(min(due) // 1000 - 1, now // 1000) if due else None
        if following is not None and (alarm is None or following < alarm):
            if alarm is not None:
                self.handle.deleteTimer(alarm)
            self.handle.registerTimer(following)
            alarm = following
        # What was read as a row can only be written as a plain tuple.
        self.order.update((state and tuple(state), [(seq, *c) for seq, c in waiting.items()], [(seq, *o) for seq, o in offers.items()], alarm))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        state, waiting, offers, _ = self.order.get()
        order = state and dict(zip(field_names(ORDER), state))
        waiting = {seq: command for seq, *command in waiting}
        offers = {seq: tuple(offer) for seq, *offer in offers}
        for ts, seq in sorted((command[0], seq) for seq, command in waiting.items() if command[0] <= now):
            command = dict(zip(field_names(COMMAND), waiting.pop(seq)))
            kind, courier = command["kind"], command["courier_id"]
            order, accepted = apply_command(order, command)
            if accepted and kind == "offer":
                offers[seq] = (courier, command["session_id"], ts)
            elif accepted and kind in ("take", "refuse", "expire"):
                offers = {s: o for s, o in offers.items() if o[0] != courier or ts > o[2] + self.timeout}
            if order:
                order["changes"] += 1
                yield self._event(key, kind, seq, ts, courier, accepted, order, now)
        for seq, (courier, session, ts) in list(offers.items()):
            if ts + self.timeout < now:
                del offers[seq]
                yield self._event(key, "timeout", seq, ts, courier, True, {"session_id": session}, now)
        self._keep(order and tuple(order.values()), waiting, offers, None, now)

    @staticmethod
    def _event(key, event: str, seq: int, ts: int, courier, accepted: bool, order: dict, now: int) -> Row:
        rest = [order.get(f) for f in ("status", "session_id", "take", "delivery", "finalize", "finalize_comment", "changes")]
        return Row(*field_names(EVENTS))(key[0], event, seq, ts, courier, accepted, *rest, now)

    def close(self) -> None:
        pass


def order_states(orders: DataFrame, offers: DataFrame) -> DataFrame:
    """``order_id`` and the state, as :data:`ORDER`, in which each order of the snapshots begins."""
    pending = offers.groupBy("order_id").agg(F.collect_list("courier_id").alias("pending"))
    snapshot = F.struct(
        "status", "session_id", micros("take_datetime").alias("take"), micros("delivery_datetime").alias("delivery"),
        micros("finalize_datetime").alias("finalize"), "finalize_comment", F.lit(0).cast("long").alias("changes"),
        F.coalesce("pending", F.array().cast("array<bigint>")).alias("pending"))
    return orders.join(pending, orders["id"] == pending["order_id"], "left").select(F.col("id").alias("order_id"), snapshot.alias("snapshot"))


def command_state(rules: Rules) -> tuple[Column, Column]:
    """A row of the order log as :data:`COMMAND`, and its decoded payload."""
    payload = decode_order_payload(F.col("payload"), rules)
    valid = (F.col("kind") == "create") & payload["reason"].isNull()
    return F.struct(micros("ts").alias("ts"), "kind", "courier_id", "session_id", "is_success", "courier_fault", "comment",
                    valid.alias("valid")), payload


def order_events(commands: DataFrame, orders: DataFrame, offers: DataFrame, rules: Rules) -> DataFrame:
    """The stream of :data:`EVENTS` for a stream of commands over the snapshots of orders and pending offers."""
    rows = commands.select("order_id", "seq", F.timestamp_micros(micros("ts")).alias("event_time"), command_state(rules)[0].alias("command"))
    rows = rows.withWatermark("event_time", rules.watermark).join(order_states(orders, offers), "order_id", "left")
    return by_block(rows, "order_id").transformWithState(
        statefulProcessor=Blocks(OrderLifecycle(rules.offer_timeout_seconds), "order_id"), outputStructType=EVENTS, outputMode="Append",
        timeMode="eventTime")


def latest_orders(events: DataFrame) -> DataFrame:
    """Each order of a table of events after its last command."""
    state = F.struct("status", "session_id", "take", "delivery", "finalize", "finalize_comment")
    last = events.where("event != 'timeout'").groupBy(F.col("order_id").alias("id")).agg(F.max_by(state, "changes").alias("s")).select("id", "s.*")
    return last.select("id", "status", "session_id", from_micros("take").alias("take_datetime"), from_micros("delivery").alias("delivery_datetime"),
                       from_micros("finalize").alias("finalize_datetime"), "finalize_comment")


def expire_commands(events: DataFrame, rules: Rules) -> DataFrame:
    """Offers that ran out as commands for the order log, with ``offer_ts`` and ``deadline`` besides.

    A command carries the latest time seen when the offer ran out, since one dated at the deadline would come too late for the
    order stream. Its ``seq`` is that of the offer's command, negated.
    """
    out = events.where("event = 'timeout'").withColumn("offer_ts", from_micros("ts"))
    return out.select(
        (-F.col("seq")).alias("seq"), (from_micros("watermark") + F.expr(f"INTERVAL {rules.watermark}")).alias("ts"), "order_id",
        F.lit("expire").alias("kind"), "courier_id", "session_id", F.lit(None).cast("boolean").alias("is_success"),
        F.lit(None).cast("boolean").alias("courier_fault"), F.lit(None).cast("string").alias("comment"),
        F.lit(None).cast("string").alias("payload"), "offer_ts",
        (F.col("offer_ts") + F.expr(f"INTERVAL {rules.offer_timeout_seconds} SECONDS")).alias("deadline"))
