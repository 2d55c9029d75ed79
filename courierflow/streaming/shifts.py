"""Open shifts as keyed state: a courier's request closes them at once, and a timer closes what is left at the planned end.

Times are microseconds since 1970.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from courierflow.functions.expressions import at_tod
from courierflow.rules import Rules
from courierflow.sources.logs import decode_shift_body
from courierflow.streaming.orders import micros

CLOSED = "id bigint, closed bigint, by_request boolean"


class ShiftClosing(StatefulProcessor):
    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getMapState("open", "id bigint", "begins bigint, ends bigint")
        self.requests = handle.getMapState("requests", "ts bigint", "seq bigint")

    def _opened(self, shift: int, begins: int, ends: int) -> None:
        self.open.updateValue((shift,), (begins, ends))
        self.handle.registerTimer(ends // 1000 - 1)

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        for shift in initialState.shifts:
            self._opened(shift["id"], shift["begins"], shift["ends"])

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        for row in sorted(rows, key=lambda r: (r.ts, r.seq)):
            if row.kind == "end_shift":
                self.requests.updateValue((row.ts,), (row.seq,))
                self.handle.registerTimer(row.ts // 1000)
            elif not self.open.containsKey((row.session_id,)):
                self._opened(row.session_id, row.begins, row.ends)
        requests = sorted(ts for (ts,) in self.requests.keys())
        for (shift,), (begins, _) in list(self.open.iterator()):
            if closed := next((ts for ts in requests if ts >= begins), None):
                self.open.removeKey((shift,))
                yield Row("id", "closed", "by_request")(shift, closed, True)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        for (shift,), (_, ends) in list(self.open.iterator()):
            if ends <= now:
                self.open.removeKey((shift,))
                yield Row("id", "closed", "by_request")(shift, now, False)
        # No shift that begins before these requests can arrive any more.
        for (ts,) in [ts for ts in self.requests.keys() if ts[0] <= now]:
            self.requests.removeKey((ts,))

    def close(self) -> None:
        pass


def closed_shifts(requests: DataFrame, shifts: DataFrame, rules: Rules) -> DataFrame:
    """The stream of :data:`CLOSED` for a stream of courier requests, beginning with the open ones among ``shifts``."""
    def times(day, start, end, earliest=None):
        begins = micros(at_tod(day, start))
        return (F.greatest(begins, earliest) if earliest is not None else begins).alias("begins"), micros(at_tod(day, end)).alias("ends")

    known = shifts.where("end_real_time IS NULL").select(
        "courier_id", F.struct("id", *times(F.col("session_day"), F.col("start_time"), F.col("end_time"))).alias("shift"))
    known = known.groupBy("courier_id").agg(F.collect_list("shift").alias("shifts"))
    rows = requests.where("kind IN ('start_shift', 'end_shift')").withColumns(
        {"b": decode_shift_body(F.col("body")), "event_time": F.timestamp_micros(micros("ts"))}).withWatermark("event_time", rules.watermark)
    rows = rows.where("kind = 'end_shift' OR (b.reason IS NULL AND session_id IS NOT NULL)").join(
        shifts.select(F.col("id").alias("session_id"), F.lit(True).alias("listed")), "session_id", "left").where("listed IS NULL")
    rows = rows.select("courier_id", micros("ts").alias("ts"), "seq", "kind", "session_id", "event_time",
                       *times(F.to_date("ts"), F.col("b.start_time"), F.col("b.end_time"), micros("ts")))
    return rows.groupBy("courier_id").transformWithState(
        statefulProcessor=ShiftClosing(), outputStructType=CLOSED, outputMode="Append", timeMode="eventTime",
        initialState=known.groupBy("courier_id"))
