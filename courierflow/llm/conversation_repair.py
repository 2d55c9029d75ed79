"""Find the cheapest edits that turn broken conversations into well-formed ones.

A well-formed conversation has at most one system turn, at its start, and then user and assistant
turns in pairs. Turns may be kept, given another role, deleted, or inserted; blank and repeated turns
must go, and a turn that breaks off costs extra unless it is deleted. Iterative-deepening A* finds the edits: a
depth-first search tries them in alphabetical order under a bound on the cost, which rises until a search
succeeds. States that failed are kept with the budget they had. So the first path found is
the cheapest, and the alphabetically first of these. The estimate of what is left to pay comes from the same
problem without the rule that a system turn needs an answer, which makes one or two searches enough.

Turns are sorted by Spark and pass through each task as a stream. Of a conversation only a few bytes per turn
are held, never its texts, so its length is not limited by memory.

Edge cases: turns are ordered by number (null first), then role and text; a null role or text is one
blank; repeated rows are duplicates, of which the first stays; a null id is a conversation of its own; an
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: What the edits cost; ``BROKEN_OFF`` is added for a truncated turn that stays.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 3, 4, 3, 3
#: What is wrong with a turn: nothing, its text breaks off, or it must go.
FINE, TRUNCATED, UNUSABLE = 0, 1, 2
#: Characters that count as blanks, and those that end a sentence.
BLANKS, ENDS = " \t\n\v\f\r", ".!?"

# States of the conversation so far: nothing yet, and after a system, assistant or user turn.
_START, _SYSTEM, _ASSISTANT, _USER = range(4)
_AFTER = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}
_NEXT = {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER, _USER: _ASSISTANT}
_NEVER = 1 << 60


def _estimates(roles: str, faults: bytes) -> list[tuple[int, int, int, int]]:
    """For each turn and state the least that the rest can cost if a system turn needs no answer."""
    def closed(start: int, answered: int, asked: int) -> tuple[int, int, int, int]:
        """The costs when turns may also be inserted here."""
        answered, asked = min(answered, INSERT + asked), min(asked, INSERT + answered)
        return min(start, INSERT + asked), answered, answered, asked

    costs = [closed(0, 0, _NEVER)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        after = costs[-1]
        ways = [DELETE + cost for cost in after]
        if fault != UNUSABLE:
            extra = BROKEN_OFF if fault == TRUNCATED else 0
            for state in (_START, _ASSISTANT, _USER):
                ways[state] = min(ways[state], REROLE + extra + after[_NEXT[state]])
                if (state, role) in _AFTER:
                    ways[state] = min(ways[state], KEEP + extra + after[_AFTER[state, role]])
        costs.append(closed(ways[_START], ways[_ASSISTANT], ways[_USER]))
    return costs[::-1]


def _edits(state: int, role: str, fault: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at a turn in alphabetical order: letter, cost, turns used up, state after it."""
    if role:
        yield "D", DELETE, 1, state
    yield "I", INSERT, 0, _NEXT[state]
    if role and fault != UNUSABLE:
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        if (state, role) in _AFTER:
            yield "K", KEEP + extra, 1, _AFTER[state, role]
        yield "R", REROLE + extra, 1, _NEXT[state]


def cheapest_edits(roles: str, faults: bytes) -> tuple[int, str]:
    """The least cost and its edits (``D``, ``I``, ``K``, ``R``) for turns given by the initials of their roles."""
    estimates, count = _estimates(roles, faults), len(roles)
    bound = estimates[0][_START]
    while True:
        failed: dict[tuple[int, int], int] = {}  # the largest budget with which a state led nowhere
        path, over = [], _NEVER
        stack = [(0, _START, bound, _edits(_START, roles[:1], faults[0] if count else FINE))]
        while stack:
            at, state, budget, edits = stack[-1]
            if at == count and state in (_START, _ASSISTANT):
                return bound - budget, "".join(path)
            for letter, cost, used, after in edits:
                left, then = budget - cost, at + used
                if left < estimates[then][after]:
                    over = min(over, bound - left + estimates[then][after])
                elif failed.get((then, after), -1) < left:
                    path.append(letter)
                    stack.append((then, after, left, _edits(after, roles[then:then + 1], faults[then] if then < count else FINE)))
                    break
            else:
                failed[at, state] = max(budget, failed.get((at, state), -1))
                stack.pop()
                if path:
                    path.pop()
        bound = over


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return turns.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows in turn with their conversation, whatever batches they came in."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    return groupby(rows(), key=lambda row: row[0])


def _written(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000, chars: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Batches of ``size`` rows, or fewer where their texts are long."""
    held, length = [], 0
    for row in rows:
        held.append(row)
        length += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= size or length >= chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, length = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _plan(conv, rows: Iterator[tuple]) -> tuple:
    roles, faults, seen = [], bytearray(), set()
    first = latest = None
    distinct = blank = duplicate = truncated = 0
    for _, turn, initial, digest, ending in rows:
        if turn is not None and turn != latest:
            first, latest, distinct = turn if first is None else first, turn, distinct + 1
        empty, repeated, cut = ending == "", digest in seen, ending not in ENDS
        seen.add(digest)
        blank += empty
        duplicate += repeated and not empty
        truncated += cut and not repeated
        roles.append(initial or " ")
        faults.append(UNUSABLE if empty or repeated else TRUNCATED if cut else FINE)
    letters = "".join(roles)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
    gaps = latest - first + 1 - distinct if distinct else 0
    return conv, gaps, blank, duplicate, truncated, illegal, *cheapest_edits(letters, bytes(faults))


def plan_repairs(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv``, the ``gaps`` in its numbering, how many turns are ``blank``, else
    ``duplicate``, else ``truncated``, how many pairs of neighbours have ``illegal`` roles, and the ``cost`` and
    the letters of the cheapest edits (``audit``)."""
    rows = _turns(turns, id_col, turn_col, role_col, text_col)
    facts = rows.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text").select(
        "conv", "turn", F.substring("role", 1, 1),
        # Role and text as one value of 128 bits, so that different turns do not meet.
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))),
        F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)))
    schema = T.StructType([rows.schema["conv"], *[T.StructField(c, T.LongType()) for c in COUNTS],
                           T.StructField("audit", T.StringType())])
    arrow = to_arrow_schema(schema)
    return facts.mapInArrow(lambda batches: _written((_plan(*c) for c in _conversations(batches)), arrow), schema)


def _repaired(conv, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The first row holds the edits, the others are the turns."""
    state, step = _START, 0
    for edit in next(rows)[3]:
        role, text = ("", "") if edit == "I" else next(rows)[1:3]
        if edit == "D":
            continue
        state = _AFTER[state, role[0]] if edit == "K" else _NEXT[state]
        if edit != "K":
            role = "user" if state == _USER else "assistant"
        yield conv, step, edit, role, text
        step += 1


def repaired_turns(turns: DataFrame, repairs: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns that the edits of :func:`plan_repairs` leave: ``conv``, ``step`` (from 0), ``edit``, ``role``, ``text``.

    Inserted turns have an empty text. The turns of a conversation come in order and in one partition.
    """
    rows = _turns(turns, id_col, turn_col, role_col, text_col)
    edits = repairs.select("conv", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    both = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(edits)
    both = both.repartition("conv").sortWithinPartitions(
        "conv", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text").select("conv", "role", "text", "audit")
    schema = T.StructType([rows.schema["conv"], T.StructField("step", T.LongType()),
                           *[T.StructField(c, T.StringType()) for c in ("edit", "role", "text")]])
    arrow = to_arrow_schema(schema)
    return both.mapInArrow(
        lambda batches: _written((row for c in _conversations(batches) for row in _repaired(*c)), arrow), schema)


def _digest(conv, rows: Iterator[tuple]) -> tuple:
    digest = hashlib.sha256()
    for n, (_, role, text) in enumerate(rows):
        digest.update(("\n" * (n > 0) + f"{role}:{text}").encode())
    return conv, digest.hexdigest()


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of :func:`repaired_turns`, written as ``role:text`` lines: ``conv``, ``digest``.

    It reads the turns where they are, so ``repaired`` must come straight from that function.
    """
    schema = T.StructType([repaired.schema["conv"], T.StructField("digest", T.StringType())])
    arrow = to_arrow_schema(schema)
    return repaired.select("conv", "role", "text").mapInArrow(
        lambda batches: _written((_digest(*c) for c in _conversations(batches)), arrow), schema)
