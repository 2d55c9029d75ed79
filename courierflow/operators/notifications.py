"""Messages to all couriers: unread sets, read receipts and new messages.

A courier sees the messages created strictly after the courier was. That is a
range condition, not a key, so a plain join would compare every courier with
every message. Instead messages lie in blocks of neighbouring ids, and a courier
meets a block at once, together with the receipts for it. Only then do the unread
messages of the block become rows, which no later step sorts, groups or moves, so
a task's memory does not grow with their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courierflow.functions.numbering import number_rows


#: Ids of messages in a block.
BLOCK = 256


def _block(notific_id: str) -> Column:
    return F.coalesce(F.floor(F.col(notific_id) / BLOCK), F.lit(0))


def unread_notifications(couriers: DataFrame, notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Messages created strictly after each courier that the courier has not read; repeated receipts act as one."""
    message = F.struct(F.col("id").alias("notific_id"), "title", "message", "creation_datetime")
    blocks = notifications.groupBy(_block("id").alias("block")).agg(
        F.collect_list(message).alias("messages"), F.max("creation_datetime").alias("latest"))
    seen = receipts.groupBy("courier_id", _block("notific_id").alias("block")).agg(F.collect_set("notific_id").alias("seen"))
    met = (couriers.select(F.col("id").alias("courier_id"), F.col("creation_datetime").alias("since"))
           .crossJoin(blocks.select("block", "latest")).where("latest > since")
           .join(seen, ["courier_id", "block"], "left").join(blocks.drop("latest"), "block"))
    unread = F.filter("messages", lambda m: (m["creation_datetime"] > F.col("since"))
                      & ~F.coalesce(F.array_contains("seen", m["notific_id"]), F.lit(False)))
    return met.select("courier_id", F.inline(unread)).drop("creation_datetime")


def unread_pairs(couriers: DataFrame, notifications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Courier and message of :func:`unread_notifications`, once each even if rows of couriers or messages repeat."""
    couriers = couriers.groupBy("id").agg(F.min("creation_datetime").alias("creation_datetime"))
    notifications = notifications.groupBy("id").agg(
        F.max("creation_datetime").alias("creation_datetime"), *[F.lit(None).alias(c) for c in ("title", "message")])
    return unread_notifications(couriers, notifications, receipts).select("courier_id", "notific_id")


def mark_notifications_read(receipts: DataFrame, unread: DataFrame) -> DataFrame:
    """Receipts after recording every unread message: one row per pair, ``is_new`` for added ones.

    ``unread`` has each pair once and none with a receipt, so the two need no comparison.
    """
    old = receipts.select("courier_id", "notific_id").distinct().withColumn("is_new", F.lit(False))
    return old.unionByName(unread.select("courier_id", "notific_id", F.lit(True).alias("is_new")))


def ingest_notifications(notifications: DataFrame, new_messages: DataFrame) -> DataFrame:
    """Append messages ``(seq, ts, title, message)``: each is stamped with its arrival time
    ``ts`` and gets the next free id, in arrival (seq) order after the current maximum.
    Repeated deliveries of one seq count once."""
    base = notifications.agg(F.coalesce(F.max("id"), F.lit(0).cast("long")).alias("base"))
    fresh = new_messages.dropDuplicates(["seq"])
    numbered = number_rows(fresh, "seq", "_n")
    added = numbered.crossJoin(F.broadcast(base)).select(
        (F.col("base") + F.col("_n")).cast("long").alias("id"), "title", "message",
        F.col("ts").cast("timestamp_ntz").alias("creation_datetime"))
    return notifications.unionByName(added)
