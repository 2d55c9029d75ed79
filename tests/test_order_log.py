"""The order-log fold equals applying the commands one at a time."""

import pytest

from courierflow.plans import lifecycle_jobs
from tests import brute
from tests.conftest import sf_dir

COLS = ["id", "status", "session_id", "take_datetime", "delivery_datetime", "finalize_datetime",
        "finalize_comment", "creation_datetime", "courier_share", "restaurant_id", "rejected_count"]


def _spark_rows(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def _check(got, state):
    assert set(got) == set(state)
    for oid, s in state.items():
        g = got[oid]
        for c in COLS:
            want = s["rejected"] if c == "rejected_count" else s[c]
            assert g[c] == want, (oid, c, g[c], want)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_apply_order_log_equals_serial_steps(spark, sf):
    d = sf_dir(sf)
    state, _ = brute.fold_orders(brute.read(d, "delivery_orders"), brute.read(d, "couriers_approvals"),
                                 brute.read(d, "order_commands"))
    _check(_spark_rows(lifecycle_jobs.apply_order_log(spark, d)), state)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_replay_equals_serial_steps_from_nothing(spark, sf):
    d = sf_dir(sf)
    state, _ = brute.fold_orders([], [], brute.read(d, "order_commands"))
    _check(_spark_rows(lifecycle_jobs.replay_orders(spark, d)), state)
