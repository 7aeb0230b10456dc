"""Retention dedup for keys with very many copies, spread over many tasks.

A trade's copies are kept in a chain: each kept copy is the first that arrives a full
retention after the one before.  A plain walk along the chain needs all copies of a key in
one task.  Here every copy first learns its successor, the first copy a full retention
later, within slots of one retention each.  Then jumps are doubled: if the successors of
all copies are known, so are the successors of successors, and the chain from the first
copy is complete after as many rounds as its length has binary digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.params import materialize


def successors(copies: DataFrame, ttl_ms: int, key: Sequence[str]) -> DataFrame:
    """(key, at, to) for each copy (key, at) that has one a full retention later; ``to`` is the first.

    A retention after ``at`` always lies in the next slot.  Its copies are searched in time
    order; if none is late enough, the first copy of the next slot that holds any is.
    """
    slot = F.floor(F.col("at") / F.lit(ttl_ms))
    held = copies.select(*key, slot.alias("slot"), F.col("at").alias("time"), F.col("at").alias("copy"), F.lit(None).cast("long").alias("at"))
    asked = copies.select(*key, (slot + 1).alias("slot"), (F.col("at") + F.lit(ttl_ms)).alias("time"), F.lit(None).cast("long").alias("copy"), "at")
    # Latest first; of equal times, copies come before the question, which then sees them.
    onwards = Window.partitionBy(*key, "slot").orderBy(F.col("time").desc(), F.col("copy").desc_nulls_last())
    found = held.unionByName(asked).withColumn("to", F.min("copy").over(onwards)).where(F.col("at").isNotNull())
    by_slot = held.unionByName(asked).groupBy(*key, "slot").agg(F.min("copy").alias("least"))
    later = Window.partitionBy(*key).orderBy("slot").rowsBetween(1, Window.unboundedFollowing)
    by_slot = by_slot.withColumn("least", F.min("least").over(later))
    return (
        found.join(by_slot, [*key, "slot"])
        .select(*key, "at", F.coalesce("to", "least").alias("to"))
        .where(F.col("to").isNotNull())
    )


def kept_chain(copies: DataFrame, ttl_ms: int, key: Sequence[str]) -> DataFrame:
    """The kept ones of distinct ``copies`` (key, at), the first of each key included."""
    kept = copies.groupBy(*key).agg(F.min("at").alias("at"))
    jumps = materialize(successors(copies, ttl_ms, key))
    while not jumps.isEmpty():
        reached = kept.join(jumps, [*key, "at"]).select(*key, F.col("to").alias("at"))
        kept = materialize(kept.unionByName(reached))
        onward = jumps.select(*key, F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = materialize(jumps.join(onward, [*key, "to"]).select(*key, "at", F.col("further").alias("to")))
    return kept
