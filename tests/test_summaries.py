"""Summaries of the order log against the serial version of the log."""

from collections import Counter, defaultdict

import pytest
from courierflow.plans import summary_jobs
from tests import brute
from tests.conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_status_history_is_a_chain(spark, sf):
    d = sf_dir(sf)
    state, log = brute.fold_orders(*(brute.read(d, name) for name in ("delivery_orders", "couriers_approvals", "order_commands")))
    first = {o["id"]: o["status"] for o in brute.read(d, "delivery_orders")}
    changes = summary_jobs.order_status_history(spark, d).collect()
    rows = {r.seq: r for r in changes}
    assert len(rows) == len(changes)
    chains = defaultdict(list)
    for seq, accepted, order_id, kind, _, ts in log:
        if accepted:
            chains[order_id].append((seq, kind, ts))
    assert set(rows) == {seq for chain in chains.values() for seq, _, _ in chain}
    for order_id, chain in chains.items():
        status = first.get(order_id)
        for n, (seq, kind, ts) in enumerate(chain):
            r = rows[seq]
            assert (r.order_id, r.kind, r.from_status, r.valid_from) == (order_id, kind, status, ts)
            assert r.valid_to == (chain[n + 1][2] if n + 1 < len(chain) else None)
            status = r.to_status
        assert status == state[order_id]["status"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_offer_responses(spark, sf):
    d = sf_dir(sf)
    offers = brute.read(d, "couriers_approvals")
    _, log = brute.fold_orders(brute.read(d, "delivery_orders"), offers, brute.read(d, "order_commands"))
    last, counts, waits = {}, defaultdict(Counter), defaultdict(list)
    for o in sorted(offers, key=lambda o: (o["datetime"] is not None, o["datetime"])):
        last[o["order_id"], o["courier_id"]] = o["datetime"]
        counts[o["courier_id"]]["offer"] += 1
    for _, accepted, order_id, kind, courier_id, ts in log:
        if accepted and kind in ("offer", "take", "refuse", "expire"):
            counts[courier_id][kind] += 1
            if kind == "offer":
                last[order_id, courier_id] = ts
            elif kind != "expire" and last.get((order_id, courier_id)):
                waits[courier_id].append((ts - last[order_id, courier_id]).total_seconds())
    want = {c: n for c, n in counts.items() if c is not None and n["offer"]}
    got = {r.courier_id: r for r in summary_jobs.courier_offer_responses(spark, d).collect()}
    assert set(got) == set(want)
    for courier, n in want.items():
        r, w = got[courier], waits[courier]
        assert (r.offers, r.taken, r.refused, r.expired) == (n["offer"], n["take"], n["refuse"], n["expire"])
        assert r.answer_seconds == (pytest.approx(sum(w) / len(w)) if w else None)
