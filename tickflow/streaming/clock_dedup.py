"""Deduplication with a retention measured on the processing clock.

This is the live job's own rule: a (code, sequential_id) key is remembered for
ten minutes of wall-clock time after a copy was *kept*; copies seen meanwhile
are dropped and do not extend the retention; afterwards a copy passes again.
Because it follows the processing clock, its result depends on when records
are processed (a fast replay keeps only first copies).  For results that depend
on the data alone, the arrival-time retention of the trade job is used.

Runs as a native stateful operator (``transformWithState``) over hash groups of keys, so
that Python is called once per group and handles its trades as columns.  The keys that a
micro-batch keeps in a group are remembered together, as one state entry that expires on its
own after the retention.  This needs the RocksDB state store (``STATE_STORE``).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickflow.functions.decode import TRADE_COLUMNS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}
OUTPUT_SCHEMA = (
    "code string, trade_price double, trade_volume double, trade_timestamp long, ask_bid string, "
    "sequential_id long, msg_partition int, msg_offset long, arrival_ms long"
)


KEY = ["code", "sequential_id"]
ORDER = ["arrival_ms", "msg_partition", "msg_offset"]
# Groups that keys are dealt into.  A task holds the trades of one group at a time.
GROUPS = 4096


class RetainedTrades(StatefulProcessor):
    """Lets the first copy of each trade pass and drops others until its retention is over."""

    def __init__(self, ttl_ms: int):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = "codes array<string>, sequential_ids array<bigint>"
        self.kept = handle.getListState("kept", schema, ttlDurationMs=self.ttl_ms)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = None
        for batch in rows:
            batch = batch if first is None else pd.concat([first, batch])
            first = batch.sort_values(ORDER, kind="stable").drop_duplicates(KEY)
        if first is None:
            return
        live = [pd.DataFrame(dict(zip(KEY, entry))) for entry in self.kept.get()]
        repeated = pd.concat([*live, first[KEY]]).duplicated().to_numpy()[-len(first) :]
        passed = first[~repeated]
        if len(passed):
            self.kept.appendValue(tuple(passed[name].tolist() for name in KEY))
            yield passed[list(TRADE_COLUMNS)]

    def close(self) -> None:
        """Nothing to release."""


def clock_dedup(trades: DataFrame, ttl_ms: int = 600_000, groups: int = GROUPS) -> DataFrame:
    """Streaming trades -> kept trades (append mode), keyed on (code, sequential_id).

    ``groups`` must stay the same for a checkpoint.
    """
    group = F.pmod(F.xxhash64(*KEY), F.lit(groups)).alias("key_group")
    return trades.select(*TRADE_COLUMNS, group).groupBy("key_group").transformWithStateInPandas(
        RetainedTrades(ttl_ms), outputStructType=OUTPUT_SCHEMA, outputMode="Append", timeMode="ProcessingTime"
    )
