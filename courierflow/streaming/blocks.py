"""Keyed state for blocks of neighbouring ids.

Every access to keyed state from Python costs a round trip to the JVM, and so does every key of a micro-batch. A processor written for
a single id therefore runs here for a whole block: the states of up to :data:`BLOCK` consecutive ids are read and written together, as
JSON text, and share one timer. Ids are given out in turn, so the ones in use at the same time mostly lie in the same blocks, and the
size of a state does not grow with the table. Ids that lie far apart only cost more round trips.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: Consecutive ids whose states are kept together, a power of two.
BLOCK = 128


def by_block(rows: DataFrame, id_: str) -> GroupedData:
    """Rows grouped by the block of their id."""
    return rows.withColumn("block", F.shiftright(id_, BLOCK.bit_length() - 1)).groupBy("block")


class _Single:
    """What a processor sees as the handle and the only state of one id."""
    def __init__(self, value=None, alarm: int | None = None):
        self.value, self.alarm = value, alarm

    def getValueState(self, name: str, schema: str) -> _Single:
        return self

    def get(self):
        return self.value

    def update(self, value: tuple) -> None:
        self.value = value

    def registerTimer(self, at: int) -> None:
        self.alarm = at

    def deleteTimer(self, at: int) -> None:
        self.alarm = None


class Blocks(StatefulProcessor):
    """Runs ``single``, a processor with one state value and at most one timer per id, for rows grouped by :func:`by_block`."""

    def __init__(self, single: StatefulProcessor, id_: str):
        self.single, self.id = single, id_

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.states = handle.getValueState("states", "states string")

    def _read(self) -> dict[int, _Single]:
        kept = self.states.get()
        return {int(id_): _Single(*one) for id_, one in json.loads(kept[0]).items()} if kept else {}

    def _write(self, states: dict[int, _Single], alarm: int | None) -> None:
        """Store the states and move the timer from ``alarm`` to the earliest one of the ids."""
        following = self._alarm(states)
        if following != alarm:
            if alarm is not None:
                self.handle.deleteTimer(alarm)
            if following is not None:
                self.handle.registerTimer(following)
        self.states.update((json.dumps({id_: (one.value, one.alarm) for id_, one in states.items()}),))

    @staticmethod
    def _alarm(states: dict[int, _Single]) -> int | None:
        return min((one.alarm for one in states.values() if one.alarm is not None), default=None)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        states, arrived = self._read(), defaultdict(list)
        alarm = self._alarm(states)
        for row in rows:
            arrived[row[self.id]].append(row)
        for id_, its_rows in arrived.items():
            self.single.init(states.setdefault(id_, _Single()))
            yield from self.single.handleInputRows((id_,), iter(its_rows), timerValues)
        self._write(states, alarm)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        states, now = self._read(), timerValues.getCurrentWatermarkInMs()
        for id_, one in states.items():
            if one.alarm is not None and one.alarm < now:
                one.alarm = None
                self.single.init(one)
                yield from self.single.handleExpiredTimer((id_,), timerValues, expiredTimerInfo)
        self._write(states, None)  # Spark removes the timer that fired

    def close(self) -> None:
        self.single.close()
