"""Batch jobs that write tables: trade landing, ranking history, late correction.

Each job is idempotent: running it again over the same input leaves its tables
unchanged.  Appends go through an anti-join on the table's key, which reads only the
days that the new rows fall in, so a rerun or an overlapping batch adds nothing.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.decode import TRADE_COLUMNS, parse_once
from tickflow.operators.totals import utc_day
from tickflow.params import JobParams
from tickflow.plans import trades as plan
from tickflow.sources.stream import RECORD_SCHEMA

TRADE_TABLE_COLUMNS = (*TRADE_COLUMNS, "day")
TRADE_TABLE_SCHEMA = (
    "code string, trade_price double, trade_volume double, trade_timestamp bigint, ask_bid string, "
    "sequential_id bigint, msg_partition int, msg_offset bigint, arrival_ms bigint, day date"
)
QUARANTINE_COLUMNS = ("msg_partition", "msg_offset", "msg_ts", "value", "arrival_day")
HISTORY_COLUMNS = ("day", *plan.RANKING_COLUMNS)
HISTORY_SCHEMA = (
    "window_start bigint, window_end bigint, position int, rank int, code string, sum_trade_volume double, "
    "sum_trade_amount double, metric double, trade_count bigint, day date"
)
STORE_COLUMNS = ("day", "code", "version", "sum_trade_volume", "sum_trade_amount", "trade_count", "written_at")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append_new(df: DataFrame, path: str, key: list[str], partition_by: str, looked_up_by: str | None = None) -> int:
    """Append rows of ``df`` whose key is not yet in the table at ``path``.

    The key includes the partition column: only partitions that the new rows fall
    into are read.  With ``looked_up_by``, files are sorted by that column and carry
    Bloom filters for it, so that a lookup of one value skips files and row groups of
    others.  Returns the number of rows appended.
    """
    spark = df.sparkSession
    rows = df.persist()
    try:
        new = rows
        if _exists(spark, path):
            touched = [r[0] for r in rows.select(partition_by).distinct().collect()]
            part = F.col(partition_by)
            inside = part.isin([t for t in touched if t is not None]) | (part.isNull() & F.lit(None in touched))
            existing = spark.read.parquet(path).where(inside).select(*key)
            same = [rows[k].eqNullSafe(existing[k]) for k in key]
            new = rows.join(existing, on=same, how="left_anti")
        count = new.count()
        if count and looked_up_by:
            order = [partition_by, looked_up_by]
            writer = new.repartitionByRange(*order).sortWithinPartitions(*order).write
            writer = writer.option(f"parquet.bloom.filter.enabled#{looked_up_by}", "true")
            writer.mode("append").partitionBy(partition_by).parquet(path)
        elif count:
            new.write.mode("append").partitionBy(partition_by).parquet(path)
        return count
    finally:
        rows.unpersist()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Raw topic records with the fixed record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


# --- landing --------------------------------------------------------------------------


def land_trades(records: DataFrame, trades_path: str, quarantine_path: str) -> tuple[int, int]:
    """Land raw records: typed trades partitioned by UTC trade day, rejects to quarantine.

    Records are identified by (msg_partition, msg_offset); landing the same or
    overlapping records again adds nothing.  Copies under new offsets are kept,
    since replays need the arrival order.
    """
    parsed = parse_once(records).persist()
    try:
        trades = parsed.where(F.col("reason").isNull()).select(
            *TRADE_COLUMNS, utc_day(F.col("trade_timestamp")).alias("day")
        )
        rejected = parsed.where(F.col("reason").isNotNull()).select(
            "msg_partition", "msg_offset", "msg_ts", "value", utc_day(F.unix_millis("msg_ts")).alias("arrival_day")
        )
        landed = append_new(trades, trades_path, ["day", "msg_partition", "msg_offset"], "day")
        quarantined = append_new(rejected, quarantine_path, ["arrival_day", "msg_partition", "msg_offset"], "arrival_day")
        return landed, quarantined
    finally:
        parsed.unpersist()


# --- ranking history ----------------------------------------------------------------------


def append_history(rankings: DataFrame, history_path: str) -> int:
    """Append aligned ranking rows to the history, partitioned by UTC day of window end.

    A (window, code) already present is not written again.
    """
    rows = rankings.select(utc_day(F.col("window_end")).alias("day"), *plan.RANKING_COLUMNS)
    return append_new(rows, history_path, ["day", "window_start", "code"], "day", looked_up_by="code")


def history_lookup(spark: SparkSession, history_path: str, start_ms: int, end_ms: int, code: str) -> DataFrame:
    """History rows of one market (exact code) with start_ms <= window_end < end_ms.

    The day filter prunes the history's partitions before any file is read.
    """
    first_day = datetime.fromtimestamp(start_ms / 1000, tz=timezone.utc).date()
    last_day = datetime.fromtimestamp(max(start_ms, end_ms - 1) / 1000, tz=timezone.utc).date()
    history = spark.read.parquet(history_path)
    return history.where(
        (F.col("day") >= F.lit(first_day))
        & (F.col("day") <= F.lit(last_day))
        & (F.col("window_end") >= F.lit(start_ms))
        & (F.col("window_end") < F.lit(end_ms))
        & (F.col("code") == F.lit(code))
    )


# --- daily late correction ---------------------------------------------------------------------


def current_totals(store: DataFrame) -> DataFrame:
    """Highest version per (day, code) of an append-only totals store."""
    rec = F.struct("version", "sum_trade_volume", "sum_trade_amount", "trade_count", "written_at")
    return store.groupBy("day", "code").agg(F.max(rec).alias("_r")).select("day", "code", "_r.*")


def _note_run(spark: SparkSession, journal: str, run: str, state: str) -> None:
    spark.range(1).select(F.lit(run).alias("run"), F.lit(state).alias("state")).write.mode("append").parquet(journal)


def _apply_correction(spark: SparkSession, run: str, store_path: str, late_path: str) -> None:
    """Append a staged run to the store and the late-trade table, leaving out what is there already."""
    rows = spark.read.parquet(f"{run}/corrections")
    present = spark.read.parquet(store_path).select("day", "code", "version", "written_at")
    rows.join(present, ["day", "code", "version", "written_at"], "left_anti").select(*STORE_COLUMNS).write.mode(
        "append"
    ).parquet(store_path)
    append_new(spark.read.parquet(f"{run}/late"), late_path, ["day", "msg_partition", "msg_offset"], "day")


def correct_late_volume(
    records: DataFrame, store_path: str, late_path: str, params: JobParams = JobParams()
) -> DataFrame:
    """The daily correction: append trades the live ranking dropped from every window
    to a late-trade table, and new versions of the affected daily totals to the store.

    Both are staged in full and noted in a journal beside the late-trade table before
    either is appended.  A run that finds an unfinished one there completes it first, so
    a run may stop at any point and be repeated.  Late trades already recorded are not
    applied again.  Returns the rows computed and appended by this run.
    """
    from tickflow.plans.reports import corrected_totals

    spark = records.sparkSession
    journal = f"{late_path}_journal"
    if _exists(spark, journal):
        noted = spark.read.parquet(journal).groupBy("run").agg(F.collect_set("state").alias("states"))
        for row in noted.where(~F.array_contains("states", "done")).orderBy("run").collect():
            _apply_correction(spark, row["run"], store_path, late_path)
            _note_run(spark, journal, row["run"], "done")
    late = plan.late_kept_trades(records, params).where(F.col("fully_late"))
    late = late.withColumn("day", utc_day(F.col("trade_timestamp")))
    if _exists(spark, late_path):
        applied = spark.read.parquet(late_path).select("day", "msg_partition", "msg_offset")
        late = late.join(applied, on=["day", "msg_partition", "msg_offset"], how="left_anti")
    run_at = datetime.now(timezone.utc).replace(tzinfo=None)
    run = os.path.join(f"{late_path}_staging", run_at.strftime("%Y%m%dT%H%M%S%f"))
    late.write.parquet(f"{run}/late")
    late = spark.read.parquet(f"{run}/late")
    corrections = corrected_totals(current_totals(spark.read.parquet(store_path)), late.drop("day")).withColumn(
        "written_at", F.lit(run_at).cast("timestamp")
    )
    corrections.select(*STORE_COLUMNS).write.parquet(f"{run}/corrections")
    if not late.isEmpty():
        _note_run(spark, journal, run, "staged")
        _apply_correction(spark, run, store_path, late_path)
        _note_run(spark, journal, run, "done")
    return spark.read.parquet(f"{run}/corrections").drop("written_at")
