"""Latest courier positions from the ping log.

Last write wins by event time, not arrival: a late ping counts at its own
timestamp. A ping without a location, or a manual shift end, removes the
position until the next ping. ``max_by`` over a (time, kind, seq) ordering key
is a partial aggregate, so the busiest courier is combined on the map side
before the shuffle instead of sorting all of its pings in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.functions.expressions import epoch_seconds

PING, SHIFT_END = 0, 1


def position_events(pings: DataFrame, requests: DataFrame | None) -> DataFrame:
    """Pings and shift ends as one event stream ``(courier_id, t, kind, seq, lat, lng, present)``.

    ``present`` is false for a removal; at the same second pings come before shift ends.
    Copies of a delivered event are identical rows with the same ordering key, so the
    last-event aggregate is the same with or without them: no shuffle is spent on
    removing them first.
    """
    p = pings.select(
        "courier_id", F.col("timestamp").alias("t"), F.lit(PING).alias("kind"), "seq",
        F.col("location.lat").alias("lat"), F.col("location.lng").alias("lng"),
        F.col("location").isNotNull().alias("present"),
    )
    if requests is None:
        return p
    ends = requests.filter(F.col("kind") == "end_shift").select(
        "courier_id", epoch_seconds(F.col("ts")).alias("t"), F.lit(SHIFT_END).alias("kind"), "seq",
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lng"),
        F.lit(False).alias("present"),
    )
    return p.unionByName(ends)


def latest_locations(pings: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """One row per courier whose last event leaves a position: (courier_id, lat, lng, timestamp)."""
    last = position_events(pings, requests).groupBy("courier_id").agg(
        F.max_by(F.struct("present", "lat", "lng", "t"), F.struct("t", "kind", "seq")).alias("e"))
    return last.filter(F.col("e.present")).select(
        "courier_id", F.col("e.lat").alias("lat"), F.col("e.lng").alias("lng"), F.col("e.t").alias("timestamp"))
