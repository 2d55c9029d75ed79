"""Use of shifts, delivery tracks, daily figures and the forecast against plain versions that compare everything with everything."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from courierflow.operators import activity
from courierflow.plans import lifecycle_jobs, summary_jobs
from courierflow.sources.tables import Tables
from tests import brute
from tests.conftest import sf_dir

FOLDERS = pytest.mark.parametrize("sf", ["sf0.001", "odd"])


@FOLDERS
def test_shift_utilisation(spark, sf):
    d = sf_dir(sf)
    trips = defaultdict(list)
    for o in brute.read(d, "delivery_orders"):
        if o["take_datetime"] and o["delivery_datetime"]:
            trips[o["session_id"]].append((o["take_datetime"], o["delivery_datetime"]))
    shifts = {s["id"]: s for s in brute.read(d, "shifts")}
    rows = summary_jobs.shift_utilisation(spark, d).collect()
    assert len(rows) == len(shifts) and any(r.most_at_once > 1 for r in rows)
    for r in rows:
        s = shifts[r.session_id]
        day = dt.datetime.combine(s["session_day"], dt.time())
        begins = day + dt.timedelta(seconds=s["start_time"])
        ends = day + dt.timedelta(seconds=s["end_time"] if s["end_real_time"] is None else s["end_real_time"])
        own = [(a, b) for a, b in trips[r.session_id] if a < b]
        cuts = sorted({begins, ends, *(t for trip in own for t in trip)})
        busy = sum((b - a).total_seconds() for a, b in zip(cuts, cuts[1:])
                   if begins <= a and b <= ends and any(x <= a and b <= y for x, y in own))
        assert r.deliveries == len(trips[r.session_id])
        assert r.shift_seconds == max(0, (ends - begins).total_seconds())
        assert r.busy_seconds == pytest.approx(busy) and r.busy_seconds <= r.shift_seconds
        assert r.most_at_once == max((sum(x <= a < y for x, y in own) for a, _ in own), default=0)


def metres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return math.asin(math.sqrt(min(1, h)))


@FOLDERS
def test_delivery_tracks(spark, sf):
    d = sf_dir(sf)
    tracks = defaultdict(set)
    for p in brute.read(d, "courier_pings"):
        at = p["location"] and (p["location"]["lat"], p["location"]["lng"])
        if at and None not in at and at != (0, 0):
            tracks[p["courier_id"]].add((p["timestamp"], p["seq"], *at))
    couriers = {s["id"]: s["courier_id"] for s in brute.read(d, "shifts")}
    want = {o["id"]: o for o in brute.read(d, "delivery_orders")
            if o["take_datetime"] and o["delivery_datetime"] and o["session_id"] in couriers}
    rows = summary_jobs.delivery_tracks(spark, d).collect()
    assert {r.order_id for r in rows} == set(want) and len(rows) == len(want)
    scale = None
    for r in rows:
        o = want[r.order_id]
        start, end = ((o[c] - dt.datetime(1970, 1, 1)).total_seconds() for c in ("take_datetime", "delivery_datetime"))
        track = sorted(tracks[couriers[o["session_id"]]])
        during = [p for p in track if start <= p[0] <= end]
        assert r.positions == len(during)
        length = sum(metres(a[2:], b[2:]) for a, b in zip(during, during[1:]))
        if length and scale is None:
            scale = r.metres / length
            assert 2 * 6.3e6 < scale < 2 * 6.4e6
        assert r.metres == pytest.approx(length * (scale or 0), abs=1e-4)
        last = [p for p in track if p[0] <= end]
        assert r.last_timestamp == (last[-1][0] if last else None)
        assert (r.address_metres is None) == (not last)
        if last and scale:
            assert r.address_metres == pytest.approx(scale * metres(last[-1][2:], (o["address_lat"], o["address_lng"])), abs=1e-4)


@FOLDERS
def test_daily_operations(spark, sf):
    d = sf_dir(sf)
    orders = lifecycle_jobs.apply_order_log(spark, d).collect()
    day = lambda t: t and t.date()
    rows = {r.day: r for r in summary_jobs.daily_operations(spark, d).collect()}
    assert set(rows) == {day(t) for o in orders for t in (o.creation_datetime, o.finalize_datetime) if t}
    for today, r in rows.items():
        new = [o for o in orders if day(o.creation_datetime) == today]
        done = [o for o in orders if day(o.finalize_datetime) == today]
        status = Counter(o.status for o in done)
        assert (r.created, r.restaurants) == (len(new), len({o.restaurant_id for o in new} - {None}))
        assert (r.successful, r.restaurant_failures, r.courier_failures) == tuple(
            status[s] for s in ("Success", "FailureByRestaurant", "FailureByCourier"))
        assert r.turnover == sum(o.order_price for o in done if o.status == "Success")
        assert r.courier_pay == sum(o.courier_share - 1500 for o in done if o.status in ("Success", "FailureByRestaurant"))
        assert r.open_orders == sum(o.creation_datetime is not None and day(o.creation_datetime) <= today
                                    and not (o.finalize_datetime and day(o.finalize_datetime) <= today) for o in orders)


def test_forecast_beats_the_plain_mean_on_later_orders(spark):
    d, start = sf_dir("sf0.1"), dt.datetime(2025, 3, 24)
    known, later = Counter(), Counter()
    for o in Tables(spark, d).delivery_orders.select("restaurant_id", "creation_datetime").collect():
        at = o.creation_datetime
        if o.restaurant_id is not None and start - dt.timedelta(days=21) <= at < start + dt.timedelta(hours=90):
            if at < start:
                known[o.restaurant_id, at.hour] += 1
            else:
                later[o.restaurant_id, at.replace(minute=0, second=0, microsecond=0)] += 1
    rows = summary_jobs.demand_forecast(spark, d).collect()
    assert len(rows) == 168 * len({r for r, _ in known}) and min(r.expected_orders for r in rows) >= 0
    errors = [[(guess - later[r.restaurant_id, r.hour]) ** 2 for guess in (r.expected_orders, known[r.restaurant_id, r.hour.hour] / 21)]
              for r in rows if r.hour < start + dt.timedelta(hours=90)]
    ours, plain = map(sum, zip(*errors))
    assert ours < 0.95 * plain


def test_tracks_take_more_tasks_for_more_positions(spark, monkeypatch):
    t = Tables(spark, sf_dir("sf0.001"))
    want = sorted(summary_jobs.delivery_tracks(spark, t.data_dir).select("order_id", "positions").collect())
    monkeypatch.setattr(activity, "POSITIONS_PER_TASK", t.courier_pings.count() // 20)
    tracks = summary_jobs.delivery_tracks(spark, t.data_dir)
    assert tracks.rdd.getNumPartitions() >= 20
    assert sorted(tracks.select("order_id", "positions").collect()) == want
