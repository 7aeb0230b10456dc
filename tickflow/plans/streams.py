"""Streaming reports: the live job run over an archived feed, read back after it.

Each function replays ``trade_messages`` from a table folder as a stream in
arrival order (one arrival interval per micro-batch), runs the streaming job to
the end of the input, and returns what its sink holds.  One query does the whole replay;
in the restart variants it ends after each interval and a new job takes over its
checkpoint, as a new process would.  Working folders are fresh per call, under the
session's checkpoint folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickflow.functions.decode import decode
from tickflow.params import JobParams, new_work_dir
from tickflow.plans.trades import RANKING_COLUMNS
from tickflow.sources.archive import archive_stream, arrival_span
from tickflow.sources.tables import ranking_posts, table_path, trade_records
from tickflow.streaming.clock_dedup import OUTPUT_SCHEMA, STATE_STORE, clock_dedup
from tickflow.streaming.delivery_watch import POST_SCHEMA, DeliveryWatch
from tickflow.streaming.trade_job import TradeStreamJob

REPLAY_INTERVAL_MS = 2 * 60 * 60_000
# A finite replay ends with its data; state that expires by the clock would run empty batches forever.
NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def run_trade_job(
    spark: SparkSession,
    folder: str,
    outputs: tuple[str, ...],
    params: JobParams | None = None,
    restarted: bool = False,
    name: str = "trade-stream",
    interval_ms: int = REPLAY_INTERVAL_MS,
    partitions: int | None = None,
) -> TradeStreamJob:
    """Replay the feed through ``TradeStreamJob``; with ``restarted`` a new job takes over
    the checkpoint after each interval."""
    work = new_work_dir(spark, name)

    def new_job() -> TradeStreamJob:
        out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
        return TradeStreamJob(out, checkpoint, params or JobParams(), outputs, partitions=partitions)

    archive, span = table_path(folder, "trade_messages"), arrival_span(trade_records(spark, folder))
    job = new_job()
    if not restarted:
        query = job.start(archive_stream(spark, archive, span, step_ms=interval_ms), available_now=False, interval="0 seconds")
        read_all(query)
        return job
    for until in [*range(span[0] + interval_ms, span[1], interval_ms), span[1]]:
        job = new_job()
        job.start(archive_stream(spark, archive, (span[0], until))).awaitTermination()
    return job


def read_all(query: StreamingQuery) -> None:
    """Let a query run until its source has nothing more, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def append_to_table(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append what ``stream`` holds now to a Parquet table, then stop."""
    writer = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_source_records(spark: SparkSession, folder: str, starting: str = "earliest") -> DataFrame:
    """The topic read as a stream (replayed archive) into a file sink, read back.

    ``starting`` "earliest" reads every record once; anything else reads only
    records appended after the query starts, so a fixed archive yields none.
    """
    work = new_work_dir(spark, "stream-source")
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    span = arrival_span(trade_records(spark, folder))
    records = archive_stream(spark, table_path(folder, "trade_messages"), span, starting, REPLAY_INTERVAL_MS)
    writer = records.drop("msg_key").writeStream.format("parquet").option("path", sink)
    read_all(writer.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start())
    schema = "msg_partition int, msg_offset bigint, msg_ts timestamp, value binary"
    return spark.read.schema(schema).parquet(sink).dropDuplicates(["msg_partition", "msg_offset"])


def stream_clock_dedup(spark: SparkSession, folder: str, ttl_ms: int = 600_000) -> DataFrame:
    """Trades kept by the processing-clock retention dedup over a replay of the feed."""
    work = new_work_dir(spark, "clock-dedup")
    sink, checkpoint = os.path.join(work, "sink"), os.path.join(work, "checkpoint")
    span = arrival_span(trade_records(spark, folder))
    records = archive_stream(spark, table_path(folder, "trade_messages"), span)
    with session_settings(spark, STATE_STORE | NO_EMPTY_BATCHES):
        append_to_table(clock_dedup(decode(records), ttl_ms), sink, checkpoint)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(sink)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold while a query is started and run."""
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stream_scheduled_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """A ranking at every full minute of the arrival clock, from the trades received by then."""
    job = run_trade_job(spark, folder, ("scheduled_rankings",), name="scheduled-ranking")
    return job.read_output(spark, "scheduled_rankings").select(*RANKING_COLUMNS)


def stream_aligned_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned rankings published by the streaming job, each window once."""
    job = run_trade_job(spark, folder, ("rankings",), name="ranking-stream")
    return job.read_output(spark, "rankings").select(*RANKING_COLUMNS)


def stream_aligned_ranking_restarted(spark: SparkSession, folder: str) -> DataFrame:
    """The aligned ranking stream, taken over by a new job after each interval."""
    job = run_trade_job(spark, folder, ("rankings",), restarted=True, name="ranking-restart")
    return job.read_output(spark, "rankings").select(*RANKING_COLUMNS)


def stream_partition_watermark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Aligned rankings of a stream whose watermark is the least over the topic's partitions,
    so that a lagging partition loses no trades; a new job takes over after each interval."""
    partitions = trade_records(spark, folder).select("msg_partition").distinct().count()
    job = run_trade_job(spark, folder, ("rankings",), restarted=True, name="partition-stream", partitions=partitions)
    return job.read_output(spark, "rankings").select(*RANKING_COLUMNS)


def stream_missed_deliveries(spark: SparkSession, folder: str, restarted: bool = False) -> DataFrame:
    """Rankings of the live job that the dashboard did not receive within a minute.

    Trades and posts are replayed side by side, in steps of the same arrival times."""
    work = new_work_dir(spark, "delivery-watch")
    spans = arrival_span(trade_records(spark, folder)), arrival_span(ranking_posts(spark, folder), "received_at")
    begun = [s for s in spans if s[1]] or [(0, 0)]
    first, end = min(s[0] for s in begun), max(s[1] for s in begun)

    def sources(until: int, step_ms: int | None = None) -> list[DataFrame]:
        trades, posts = (table_path(folder, name) for name in ("trade_messages", "ranking_posts"))
        schema = StructType.fromDDL(POST_SCHEMA)
        return [
            archive_stream(spark, trades, (first, until), step_ms=step_ms),
            archive_stream(spark, posts, (first, until), step_ms=step_ms, schema=schema, time_column="received_at"),
        ]

    def new_watch() -> DeliveryWatch:
        return DeliveryWatch(TradeStreamJob(os.path.join(work, "out"), os.path.join(work, "checkpoint")))

    watch = new_watch()
    if not restarted:
        read_all(watch.start(*sources(end, REPLAY_INTERVAL_MS), available_now=False, interval="0 seconds"))
        return watch.read_missed(spark)
    for until in [*range(first + REPLAY_INTERVAL_MS, end, REPLAY_INTERVAL_MS), end]:
        watch = new_watch()
        watch.start(*sources(until)).awaitTermination()
    return watch.read_missed(spark)


def stream_rewindowed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Twice-windowed ranking lines appended by the streaming job."""
    job = run_trade_job(spark, folder, ("lines",), name="rewindowed-stream")
    return job.read_output(spark, "lines").select("window_start", "window_end", "entries", "line")


def stream_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-market window totals emitted once each, when the watermark closes the window."""
    job = run_trade_job(spark, folder, ("window_totals",), name="totals-stream")
    return job.read_output(spark, "window_totals").select(
        "window_start", "window_end", "code", "sum_trade_volume", "sum_trade_amount", "trade_count"
    )


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Trades kept by the streaming retention dedup (a new job after each interval)."""
    job = run_trade_job(spark, folder, ("kept_trades",), restarted=True, name="dedup-stream")
    return job.read_output(spark, "kept_trades")


def stream_late_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades the live ranking dropped from every window, as a side output."""
    job = run_trade_job(spark, folder, ("rankings", "late_trades"), name="late-stream")
    return job.read_output(spark, "late_trades")


def stream_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed JSON ranking records published once per closed window."""
    job = run_trade_job(spark, folder, ("topic_records",), name="topic-stream")
    return job.read_output(spark, "topic_records").select("key", "value")


def stream_provisional_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute score table after every upsert of the stream."""
    job = run_trade_job(spark, folder, ("scores",), name="scores-stream")
    return job.read_output(spark, "scores")


def stream_landed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """The typed trade table landed by the stream, with a new job after each interval."""
    job = run_trade_job(spark, folder, ("landed_trades", "quarantine"), restarted=True, name="landing-stream")
    return job.read_output(spark, "landed_trades")
