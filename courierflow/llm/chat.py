"""Render logged chats for training, keeping only the longest state of each.

Chat services log the whole conversation again after every turn, so most logged conversations are
the beginning of a longer one. Each turn gets a hash that covers all turns up to it. A conversation whose
last hash occurs before the end of another one is a snapshot of it and is dropped by an anti-join; of equal
conversations the one with the smallest id stays. What is left is rendered with role markers.

Hashes are sums over turns, so they are added up in chunks of turns and no conversation, however long,
has to pass through one task. Long conversations are rendered in parts of ``PART_TURNS`` turns.

Edge cases: repeated rows count once; turns of one number keep the order of role and text; a null turn
comes first, a null role is ``unknown``, a null text is empty; a null id is a conversation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.llm.scratch import stored

PART_TURNS = 256
#: Marks around a turn.
OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def _hash(seed: int) -> Column:
    """39 bits, so that sums over 16 million turns stay within a long."""
    return F.pmod(F.xxhash64(F.lit(seed), "step", "role", "text"), F.lit(1 << 39))


def _running(total: str, order: str) -> str:
    return f"sum({total}) OVER (PARTITION BY conv, chunk ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"


def _earlier(total: str) -> str:
    return (f"coalesce(sum({total}) OVER (PARTITION BY conv ORDER BY chunk"
            f" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``n`` (turns up to this one), ``a`` and ``b`` (hashes of these) and ``turns`` (of the conversation)."""
    first = turns.groupBy("conv").agg(F.min("turn").alias("first"), F.count("*").alias("turns"))
    turns = turns.join(first, turns["conv"].eqNullSafe(first["conv"])).drop(first["conv"])
    # Snapshots may count their turns from another number.
    turns = turns.withColumn("step", F.coalesce(F.col("turn") - F.col("first"), F.lit(-1))).drop("first", "turn")
    turns = turns.withColumns({"x": _hash(1), "y": _hash(2), "chunk": F.floor(F.col("step") / PART_TURNS)})
    chunks = turns.groupBy("conv", "chunk").agg(F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"))
    chunks = chunks.selectExpr("conv AS of", "chunk AS part", *[f"{_earlier(c)} AS {c}0" for c in ("n", "x", "y")])
    order = "step, role, text"
    turns = turns.selectExpr("*", f"{_running('1', order)} AS n1", f"{_running('x', order)} AS x1",
                             f"{_running('y', order)} AS y1")
    return turns.join(chunks, turns["conv"].eqNullSafe(chunks["of"]) & (turns["chunk"] == chunks["part"])).selectExpr(
        "conv", "turns", "role", "text", "n0 + n1 AS n", "x0 + x1 AS a", "y0 + y1 AS b")


def render_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``id``, ``part`` (from 0), ``n_turns`` of the part, ``copies`` (equal conversations) and the rendered ``text``."""
    turns = turns.select(
        F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit("unknown")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")).distinct()
    hashed = stored(prefix_hashes(turns))
    whole = hashed.where("n = turns").groupBy("a", "b").agg(F.min("conv").alias("kept"), F.count("*").alias("copies"))
    begun = hashed.where("n < turns").select("a", "b").distinct()
    longest = whole.join(begun, ["a", "b"], "left_anti")
    kept = hashed.join(longest.select("kept", "copies"), F.col("conv").eqNullSafe(F.col("kept")))
    turn = F.concat(F.replace(F.lit(OPEN), F.lit("{role}"), F.col("role")), "text", F.lit("\n" + CLOSE))
    parts = kept.groupBy("conv", F.floor((F.col("n") - 1) / PART_TURNS).alias("part"), "copies").agg(
        F.count("*").alias("n_turns"), F.array_sort(F.collect_list(F.struct("n", turn.alias("t")))).alias("lines"))
    return parts.select(F.col("conv").alias("id"), "part", "n_turns", "copies",
                        F.array_join(F.col("lines.t"), "").alias("text"))
