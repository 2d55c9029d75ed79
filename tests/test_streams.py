"""Streaming jobs equal their batch twins over several micro-batches and a restart."""

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row, functions as F

from courierflow.functions.expressions import ts_lit
from courierflow.streaming import blocks, orders, totals

TABLES = ("restaurants", "couriers", "curators", "shifts", "delivery_orders", "couriers_approvals",
          "courier_rating", "notifications", "notifications_to_couriers", "order_commands",
          "courier_requests", "courier_pings")


def split_copy(src: str, streamed: tuple[str, ...], parts: int = 3) -> str:
    """A data folder where the streamed tables are cut into ``parts`` files by seq (or id)."""
    d = tempfile.mkdtemp(prefix="courierflow-split-")
    for t in TABLES:
        path = os.path.join(src, f"{t}.parquet")
        if t not in streamed:
            os.symlink(path, os.path.join(d, f"{t}.parquet"))
            continue
        table = pq.read_table(path)
        key = "seq" if "seq" in table.column_names else "id"
        table = table.sort_by(key)
        step = (table.num_rows + parts - 1) // parts
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), os.path.join(d, f"{t}-{i}.parquet"))
    return d


def rows(df):
    return sorted(map(tuple, df.collect()))


def behind_watermark(t):
    latest = t.order_commands.agg(F.max("ts")).first()[0] - dt.timedelta(minutes=10)
    return latest, t.order_commands.filter(F.col("ts") <= ts_lit(latest))


def split_by_time(src: str) -> str:
    """A data folder whose commands come in three files, none later than the next."""
    d = tempfile.mkdtemp(prefix="courierflow-split-")
    for t in TABLES:
        path = os.path.join(src, f"{t}.parquet")
        if t != "order_commands":
            os.symlink(path, os.path.join(d, f"{t}.parquet"))
            continue
        table = pq.read_table(path).sort_by([("ts", "ascending"), ("seq", "ascending")])
        step = table.num_rows // 3 + 1
        for i in range(3):
            name = os.path.join(d, f"{t}-{i}.parquet")
            pq.write_table(table.slice(i * step, step), name)
            os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))  # files are read by age
    return d


class CountedState:
    """The state of one order in memory, with the number of times it was used."""
    def __init__(self):
        self.value, self.uses, self.timers = None, 0, []

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.uses += 1
        return self.value

    def update(self, value):
        self.uses += 1
        self.value = value

    def registerTimer(self, at):
        self.timers.append(at)

    def deleteTimer(self, at):
        self.timers.remove(at)


def test_an_order_costs_few_state_accesses_however_many_commands_it_gets():
    def command(seq, kind, courier=None):
        values = dict(ts=seq * 60_000_000, kind=kind, courier_id=courier, session_id=5, is_success=None, courier_fault=None, comment=None,
                      valid=True)
        return SimpleNamespace(seq=seq, command=values, snapshot=None, rating=None, created=dict(method="Cash", order_price=1, courier_share=1))

    # Made-up commands: one offer is refused, the next one taken, and the last one is not due yet.
    steps = [("create", None), ("offer", 1), ("refuse", 1), ("offer", 2), ("take", 2), ("ready", None), ("pick", None), ("deliver", None)]
    rows = [command(n + 1, *step) for n, step in enumerate(steps)]
    state, lifecycle_of_one = CountedState(), orders.OrderLifecycle(300)
    lifecycle_of_one.init(state)
    list(lifecycle_of_one.handleInputRows((9,), iter(reversed(rows)), None))
    assert state.timers == [59_999]
    state.timers.clear()  # it fires
    watermark = SimpleNamespace(getCurrentWatermarkInMs=lambda: 7 * 60_000)
    events = list(lifecycle_of_one.handleExpiredTimer((9,), watermark, None))
    assert [e.event for e in events] == [kind for kind, _ in steps[:-1]] and events[-1].status == "Delivering"
    assert state.timers == [8 * 60_000 - 1] and state.uses == 4

    state, credits = CountedState(), totals.OrderCredits()
    credits.init(state)
    assert [(c.part, c.source, c.version) for c in credits.handleInputRows((9,), iter(rows), None)] == [("take", 2, 1)]
    assert not list(credits.handleInputRows((9,), iter(rows), None)) and state.uses == 4


def test_neighbouring_orders_share_their_state_accesses_and_timer():
    def create(order_id, minute):  # made up
        values = dict(ts=minute * 60_000_000, kind="create", courier_id=None, session_id=None, is_success=None, courier_fault=None, comment=None,
                      valid=True)
        return Row(order_id=order_id, seq=order_id, command=values, snapshot=None)

    state, together = CountedState(), blocks.Blocks(orders.OrderLifecycle(300), "order_id")
    together.init(state)
    watermark = SimpleNamespace(getCurrentWatermarkInMs=lambda: 50 * 60_000)
    rows = [create(n, n) for n in range(1, 101)]
    assert not list(together.handleInputRows((0,), iter(rows[::2]), None))
    assert not list(together.handleInputRows((0,), iter(rows[1::2]), None))
    assert state.timers == [59_999] and state.uses == 4
    state.timers.clear()  # it fires
    assert [e.order_id for e in together.handleExpiredTimer((0,), watermark, None)] == [*range(1, 51, 2), *range(2, 51, 2)]
    assert state.timers == [51 * 60_000 - 1] and state.uses == 6
