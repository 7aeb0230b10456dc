"""Trade deduplication on (code, sequential_id), in arrival order.

Arrival order is (arrival_ms, msg_partition, msg_offset).  Two rules:

* ``first_arrivals``: keep the first copy of each trade, forever.
* ``ttl_dedup``: keep the first copy; a later copy passes again once its arrival
  is at least one retention period after the last *kept* copy.  Dropped copies do
  not extend the retention.  Event time plays no part, so late trades are never
  dropped here.

Both start with a partial aggregation on (code, sequential_id, arrival_ms) that
keeps the first record of each arrival millisecond, so exact repeats and copies of
the same millisecond collapse early.  The retention rule then keeps each key's first
copy and walks, in arrival order, only copies that came a full retention later.  The
walk remembers one kept arrival, however many copies a key has.  Keys with more copies
than a task should see can be spread over many (``crowd``).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.retention import kept_chain
from tickflow.params import materialize

# Executors get the walk with the job and need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEY = ("code", "sequential_id")
ORDER = ("arrival_ms", "msg_partition", "msg_offset")


def _first_per_arrival(trades: DataFrame, key=KEY) -> DataFrame:
    """One row per (key, arrival_ms) with the record first in arrival order as struct ``_r``.

    The struct's leading fields (msg_partition, msg_offset) make ``min`` pick the
    first record; any further columns ride along in the struct.
    """
    payload = [c for c in trades.columns if c not in (*key, "arrival_ms", "msg_partition", "msg_offset")]
    return trades.groupBy(*key, "arrival_ms").agg(F.min(F.struct("msg_partition", "msg_offset", *payload)).alias("_r"))


def first_arrivals(trades: DataFrame, key=KEY) -> DataFrame:
    """The first copy of each (code, sequential_id) in arrival order; columns kept."""
    first = _first_per_arrival(trades, key).groupBy(*key).agg(F.min(F.struct("arrival_ms", "_r")).alias("_f"))
    return first.select(*key, "_f.arrival_ms", "_f._r.*").select(*trades.columns)


def _passing(ttl_ms: int, key) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Filter for rows sorted by key and arrival: those a full retention after the last kept one."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, kept_at = None, 0
        for batch in batches:
            names = (*key, "_first", "arrival_ms")
            passes = []
            for *row_key, first, arrival in zip(*(batch.column(n).to_pylist() for n in names)):
                if row_key != current:
                    current, kept_at = row_key, first
                passes.append(arrival >= kept_at + ttl_ms)
                if passes[-1]:
                    kept_at = arrival
            yield batch.filter(pa.array(passes, pa.bool_()))

    return walk


def _kept(arrivals: DataFrame, ttl_ms: int, key) -> DataFrame:
    """Kept copies with ``readmitted``: whether an earlier copy of the key was kept.

    Takes the result of ``_first_per_arrival``; both parts read the same shuffled rows.
    """
    copies = Window.partitionBy(*key).orderBy("arrival_ms")
    seen = arrivals.withColumn("_first", F.first("arrival_ms").over(copies))
    later = seen.where(F.col("arrival_ms") >= F.col("_first") + F.lit(ttl_ms))
    readmitted = later.repartition(*key).sortWithinPartitions(*key, "arrival_ms").mapInArrow(_passing(ttl_ms, key), later.schema)
    first = seen.where(F.col("arrival_ms") == F.col("_first"))
    return (
        first.withColumn("readmitted", F.lit(False))
        .unionByName(readmitted.withColumn("readmitted", F.lit(True)))
        .select(*key, "arrival_ms", "_r.*", "readmitted")
    )


def ttl_dedup(trades: DataFrame, ttl_ms: int, key=KEY, crowd: int | None = None) -> DataFrame:
    """Trades kept by the retention rule, one row each, columns kept.

    With ``crowd``, keys with copies in more arrival milliseconds than that are not walked
    but resolved by ``kept_chain``, over many tasks.
    """
    arrivals = _first_per_arrival(trades, key)
    if crowd is None:
        return _kept(arrivals, ttl_ms, key).select(*trades.columns)
    arrivals = materialize(arrivals)
    crowded = materialize(arrivals.groupBy(*key).count().where(F.col("count") > crowd).select(*key))
    if crowded.isEmpty():
        return _kept(arrivals, ttl_ms, key).select(*trades.columns)
    walked = _kept(arrivals.join(crowded, [*key], "left_anti"), ttl_ms, key)
    many = arrivals.join(crowded, [*key], "left_semi")
    kept = kept_chain(many.select(*key, F.col("arrival_ms").alias("at")), ttl_ms, key).withColumnRenamed("at", "arrival_ms")
    spread = many.join(kept, [*key, "arrival_ms"], "left_semi").select(*key, "arrival_ms", "_r.*")
    return walked.select(*trades.columns).unionByName(spread.select(*trades.columns))


def ttl_dedup_flags(trades: DataFrame, ttl_ms: int, key=KEY) -> DataFrame:
    """Every record of ``trades`` with ``kept`` and ``readmitted`` flags.

    ``readmitted`` marks a kept copy of a key that was kept before.  Expects one
    row per record (exact repeats removed).
    """
    kept = _kept(_first_per_arrival(trades, key), ttl_ms, key).select("msg_partition", "msg_offset", "readmitted")
    flagged = trades.join(kept, ["msg_partition", "msg_offset"], "left")
    return flagged.select(
        *trades.columns,
        F.col("readmitted").isNotNull().alias("kept"),
        F.coalesce("readmitted", F.lit(False)).alias("readmitted"),
    )
