"""Job runs over a table folder: each writes its tables into a fresh working
folder (under the session's checkpoint folder), runs twice to show that a rerun
changes nothing, and returns what the tables hold afterwards."""

from __future__ import annotations

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.decode import TRADE_COLUMNS, parse_once
from tickflow.operators.dashboard import validate_posts
from tickflow.operators.eventtime import with_watermark
from tickflow.operators.totals import utc_day
from tickflow.params import JobParams, materialize, new_work_dir
from tickflow.plans import jobs
from tickflow.plans import trades as plan
from tickflow.plans.monitoring import candles, daily_leaders
from tickflow.plans.streams import run_trade_job
from tickflow.sources.tables import daily_totals, ranking_posts, table_path

log = logging.getLogger(__name__)

HISTORY_FROM = datetime(2026, 6, 21, 23, 0, tzinfo=timezone.utc)
HISTORY_TO = datetime(2026, 6, 22, 1, 0, tzinfo=timezone.utc)


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.read_records(spark, table_path(folder, "trade_messages"))


def landed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed twice into a day-partitioned trade table and quarantine; the
    second landing adds nothing.  Returns the trade table."""
    work = new_work_dir(spark, "landing")
    trades_path, quarantine_path = os.path.join(work, "trades"), os.path.join(work, "quarantine")
    for _ in range(2):
        jobs.land_trades(_records(spark, folder), trades_path, quarantine_path)
    return spark.read.parquet(trades_path).select(*jobs.TRADE_TABLE_COLUMNS)


def aligned_ranking_job(spark: SparkSession, folder: str, params: JobParams = JobParams()) -> DataFrame:
    """The designed job as a batch backfill: raw records (fixed schema) to a trade table
    and from there to a rankings table, rejected records to a quarantine.  Returns the
    rankings table."""
    work = new_work_dir(spark, "aligned-job")
    trades, rankings = os.path.join(work, "trades"), os.path.join(work, "rankings")
    jobs.land_trades(_records(spark, folder), trades, os.path.join(work, "quarantine"))
    landed = spark.read.schema(jobs.TRADE_TABLE_SCHEMA).parquet(trades).select(*TRADE_COLUMNS)
    watermarked = materialize(with_watermark(landed, params.delay_ms))
    plan.rank_watermarked(watermarked, params).write.parquet(rankings)
    return spark.read.parquet(rankings)


def rewindowed_ranking_job(spark: SparkSession, folder: str, params: JobParams = JobParams()) -> DataFrame:
    """The twice-windowed job: raw records (fixed schema) to one text line per ranking,
    also appended to a text output; rejected records go to a quarantine and their number
    to the log.  Returns the lines with their windows."""
    work = new_work_dir(spark, "rewindowed-job")
    parsed = materialize(parse_once(_records(spark, folder)))
    quarantine(parsed, os.path.join(work, "quarantine"))
    trades = parsed.where(F.col("reason").isNull()).select(*TRADE_COLUMNS)
    ranked = plan.rewindowed_from(materialize(with_watermark(trades, params.delay_ms)), params)
    lines = materialize(plan.rewindowed_lines(ranked))
    lines.select("line").write.text(os.path.join(work, "lines"))
    return lines


def quarantine(parsed: DataFrame, path: str) -> DataFrame:
    """Write the records that the decoder rejected, raw bytes unchanged, and log how many."""
    bad = parsed.where(F.col("reason").isNotNull())
    bad.select("msg_partition", "msg_offset", "msg_ts", "value").write.parquet(path)
    rejected = parsed.sparkSession.read.parquet(path)
    log.info("%d records rejected, kept in %s", rejected.count(), path)
    return rejected


def quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the feed: records the decoder rejects, raw bytes unchanged."""
    return quarantine(parse_once(_records(spark, folder)), os.path.join(new_work_dir(spark, "rejected"), "quarantine"))


def checked_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each ranking post; posts that fail a check are written to a quarantine in full."""
    posts = ranking_posts(spark, folder)
    checks = materialize(validate_posts(posts))
    bad = posts.join(checks.where("status != 'ok'").select("post_id", "status"), "post_id")
    bad.write.parquet(os.path.join(new_work_dir(spark, "posts"), "quarantine"))
    return checks


def late_trade_table(spark: SparkSession, folder: str) -> DataFrame:
    """Trades that missed a window, written to a side table; returns the table."""
    path = os.path.join(new_work_dir(spark, "late"), "late_trades")
    plan.late_kept_trades(_records(spark, folder), JobParams()).write.parquet(path)
    return spark.read.parquet(path)


def candle_table(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute price candles appended twice to a day-partitioned table; the second
    run adds nothing.  Returns the table."""
    path = os.path.join(new_work_dir(spark, "candles"), "candles")
    found = materialize(candles(plan.retained_trades(_records(spark, folder), JobParams())))
    dated = found.withColumn("day", utc_day(F.col("minute_start")))
    for _ in range(2):
        jobs.append_new(dated, path, ["day", "minute_start", "code"], "day")
    return spark.read.schema(dated.schema).parquet(path).drop("day")


def ranking_daily_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and market of the ranking history: how often, how high and how long it ranked."""
    path = os.path.join(new_work_dir(spark, "leaders"), "history")
    jobs.append_history(plan.aligned_ranking(_records(spark, folder), JobParams()), path)
    return daily_leaders(spark.read.schema(jobs.HISTORY_SCHEMA).parquet(path))


def ranking_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the aligned rankings to a day-partitioned history twice; read it back."""
    work = new_work_dir(spark, "history")
    path = os.path.join(work, "history")
    for _ in range(2):
        jobs.append_history(plan.aligned_ranking(_records(spark, folder), JobParams()), path)
    return spark.read.parquet(path).select(*jobs.HISTORY_COLUMNS)


def ranking_history_lookup(
    spark: SparkSession,
    folder: str,
    code: str | None = None,
    start: datetime = HISTORY_FROM,
    end: datetime = HISTORY_TO,
) -> DataFrame:
    """One market's history rows with start <= window end < end (by default
    [2026-06-21 23:00, 2026-06-22 01:00) UTC).

    Without ``code``, the market with the most history rows in the range (ties:
    smallest code) is looked up.
    """
    work = new_work_dir(spark, "history-lookup")
    path = os.path.join(work, "history")
    jobs.append_history(plan.aligned_ranking(_records(spark, folder), JobParams()), path)
    start_ms = int(start.timestamp() * 1000)
    end_ms = int(end.timestamp() * 1000)
    if code is None:
        in_range = spark.read.parquet(path).where((F.col("window_end") >= start_ms) & (F.col("window_end") < end_ms))
        top = in_range.groupBy("code").count().orderBy(F.desc("count"), "code").limit(1).collect()
        code = top[0]["code"] if top else ""
    return jobs.history_lookup(spark, path, start_ms, end_ms, code).select(*_LOOKUP_COLUMNS)


_LOOKUP_COLUMNS = ("window_start", "window_end", "position", "rank", "code", "metric", "trade_count")


def late_correction_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily correction run twice against a writable copy of the totals store;
    returns the rows the runs appended (the second appends nothing)."""
    work = new_work_dir(spark, "late-correction")
    store, late = os.path.join(work, "daily_totals"), os.path.join(work, "late_trades")
    original = daily_totals(spark, folder)
    original.write.mode("overwrite").parquet(store)
    first = jobs.correct_late_volume(_records(spark, folder), store, late)
    second = jobs.correct_late_volume(_records(spark, folder), store, late)
    return first.unionByName(second)


def ranking_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking lines appended by the streaming job to its text output, read back."""
    job = run_trade_job(spark, folder, ("text",), name="text-sink")
    return spark.read.text(job.output_path("text")).select("value").withColumnRenamed("value", "line")
