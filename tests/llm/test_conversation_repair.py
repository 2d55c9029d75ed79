"""Repairs of small conversations against a search over all edits. The chats are broken on purpose for the tests."""

import hashlib
import heapq
import random
import re

from courierflow.llm.conversation_repair import cheapest_edits, plan_repairs, repaired_turns
from courierflow.llm.queries import repaired_conversations


def cheapest_by_cost(roles: str, faults: bytes) -> tuple[int, str]:
    """Edits in order of their cost, then of the alphabet; the first that gives a valid conversation."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, made = heapq.heappop(heap)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            return cost, edits
        if (at, made[-2:]) in done:
            continue
        done.add((at, made[-2:]))
        ways = [("I", r, 3, 0) for r in "ua"]
        if at < len(roles):
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, made))
            if faults[at] < 2:
                ways += [(e, r, c + 3 * faults[at], 1) for e, r, c in (("K", roles[at], 0), ("R", "u", 3), ("R", "a", 3))]
        for edit, role, price, used in ways:
            if re.fullmatch("s?(ua)*u?", made + role):
                heapq.heappush(heap, (cost + price, edits + edit, at + used, made + role))


def test_edits_equal_a_search_by_cost():
    rng = random.Random(4)
    for _ in range(3000):
        roles = "".join(rng.choices("suax ", [2, 6, 6, 1, 1], k=rng.randint(0, 8)))
        faults = bytes(rng.choices([0, 1, 2], [6, 2, 1], k=len(roles)))
        assert cheapest_edits(roles, faults) == cheapest_by_cost(roles, faults)


def test_long_conversation():
    assert cheapest_edits("ua" * 50_000, bytes(100_000)) == (0, "K" * 100_000)
    assert cheapest_edits("u" * 30_000, bytes(30_000))[0] == 45_000


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"),
    (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, None, None, "\x0b \t"), (3, 5, "assistant", None),
    (None, 0, "user", "Alone?"), (None, 1, "assistant", "No\xa0"),
]
COLUMNS = "conv_id bigint, turn bigint, role string, text string"


def test_faults_and_repairs_by_hand(spark):
    turns = spark.createDataFrame([(*r, "x", 7) for r in ROWS], COLUMNS + ", conv string, step int").repartition(3)
    known = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id bigint")

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    got = {r[0]: tuple(r)[1:] for r in repaired_conversations(turns, known).collect()}
    assert got == {
        # gaps, blank, duplicate, truncated, illegal, cost, edits
        1: (1, 0, 1, 1, 1, 7, "KKKD", sha("system:Be kind.\nuser:Hi!\nassistant:Hello")),
        2: (0, 1, 0, 0, 2, 7, "DKR", sha("user:One.\nassistant:Two.")),
        3: (0, 1, 0, 0, 0, 4, "D", sha("")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 1, 0, 3, "KK", sha("user:Alone?\nassistant:No\xa0")),
    }
    rows = repaired_turns(turns, plan_repairs(turns)).where("conv = 2").orderBy("step").collect()
    assert [tuple(r) for r in rows] == [(2, 0, "K", "user", "One."), (2, 1, "R", "assistant", "Two.")]


def test_no_turns(spark):
    turns = spark.createDataFrame([], COLUMNS)
    assert plan_repairs(turns).count() == 0 and repaired_conversations(turns, turns).count() == 0
