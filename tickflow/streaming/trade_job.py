"""The live trade job on Structured Streaming.

``TradeStreamJob.start(records_stream)`` runs one streaming query whose
``foreachBatch`` sink applies the batch operators to each micro-batch and keeps
the job's state in tables under a state folder next to the checkpoint:

* ``progress``  -- per topic partition, the greatest event time seen so far, and the last
  arrival.  The watermark a trade meets follows from these maxima of earlier batches and
  the running maxima of earlier arrivals inside its own batch, so lateness is judged per
  trade at its arrival (a plain micro-batch watermark would judge a whole batch
  by the previous batch's maximum).
* ``dedup``     -- (code, sequential_id) and last kept arrival of the keys whose
  retention had not ended when the batch began.
* ``panes``     -- per (code, one-minute pane, open-window count) totals of kept
  trades, for windows that had not fired when the batch began.
* ``due``       -- per (code, span of publication times) totals for the rankings
  published by the clock.

Each batch writes one snapshot of each table and reads only the one before it.  Older
snapshots written by the same run are deleted.

A window fires once, in the batch whose watermark first reaches its end, and is
never revised.  Every write is keyed by batch id and overwritten on retry, and
a batch reads only the state left by the one before, so a restarted or retried batch
produces the same files: output is exactly once.  Offsets live in the checkpoint.

Outputs (each optional, each a table folder with a ``batch_id`` partition):
rankings (aligned), scheduled rankings (published by the clock), ranking lines
(twice-windowed; also as plain text), closed window totals, topic records (also sent to
``topic`` if it is set, at least once), kept trades, fully late trades, landed trades and
quarantine.  Provisional per-minute scores are kept as changes: a batch writes only its own
totals, ``scores`` adds up those of each minute and market, and ``merge_scores`` keeps their
number small.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.decode import TRADE_COLUMNS, parse_once
from tickflow.operators.dedup import ttl_dedup
from tickflow.operators.eventtime import behind, open_windows, pane_start, with_watermark
from tickflow.operators.partition_watermark import with_partition_min_watermark
from tickflow.operators.totals import (
    TOTAL_COLUMNS,
    PARTIAL,
    as_double,
    due_partials,
    due_totals,
    merge_aggs,
    minute_partials,
    rollup_panes,
    total_aggs,
    utc_day,
    with_metric,
)
from tickflow.params import JobParams
from tickflow.sources.stream import write_topic

OUTPUTS = (
    "rankings",
    "scheduled_rankings",
    "text",
    "lines",
    "window_totals",
    "topic_records",
    "kept_trades",
    "late_trades",
    "landed_trades",
    "quarantine",
    "scores",
)

SCORE_SCHEMA = (
    f"minute_start bigint, code string, sum_trade_volume {PARTIAL}, sum_trade_amount {PARTIAL}, trade_count bigint"
)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def finished_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """Folders of the batches that are written in full under ``path``, by batch number."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "batch_id=*", "_SUCCESS"))
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath)
    folders = [status.getPath().getParent() for status in found or []]
    return {int(f.getName().split("=")[1]): f.toString() for f in folders}


@dataclass
class TradeStreamJob:
    """Streaming ranking job writing the selected ``outputs`` under ``out_dir``.

    ``topic``: connector options of the topic that ranking records are sent to.
    ``partitions``: how many partitions the trade topic has.  If given, the watermark is the
    least over them, so that a lagging partition loses no trades; else the greatest event
    time of all sets it.
    """

    out_dir: str
    checkpoint_dir: str
    params: JobParams = field(default_factory=JobParams)
    outputs: tuple[str, ...] = ("rankings",)
    topic: dict[str, str] | None = None
    partitions: int | None = None

    def __post_init__(self) -> None:
        unknown = set(self.outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        self.state_dir = os.path.join(self.checkpoint_dir, "state")
        self._snapshots: list[tuple[int, str]] = []

    # --- paths and state ----------------------------------------------------------

    def output_path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def _snapshot(self, name: str, batch_id: int) -> str:
        return os.path.join(self.state_dir, name, f"batch_id={batch_id}")

    def _write(self, df: DataFrame, path: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    def save_state(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write a state table as this batch leaves it; returns the written copy."""
        path = self._snapshot(name, batch_id)
        df.write.mode("overwrite").parquet(path)
        self._snapshots.append((batch_id, path))
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def state_before(self, spark: SparkSession, name: str, batch_id: int) -> DataFrame | None:
        """A state table as the batch before left it; None before the first batch."""
        path = self._snapshot(name, batch_id - 1)
        return spark.read.parquet(path) if path_exists(spark, path) else None

    def _drop_old_snapshots(self, spark: SparkSession, batch_id: int) -> None:
        """Delete snapshots of this run that no retry can need."""
        for written, path in self._snapshots:
            if written < batch_id - 1:
                hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
        self._snapshots = [s for s in self._snapshots if s[0] >= batch_id - 1]

    # --- the micro-batch ----------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int, then: Callable[[DataFrame], None] | None = None) -> None:
        """Process one micro-batch; ``then`` gets its decoded trades afterwards, while they are cached."""
        spark = batch.sparkSession
        p = self.params
        parsed = parse_once(batch).persist()
        try:
            self._process(spark, parsed, batch_id, p)
            if then:
                then(parsed.where(F.col("reason").isNull()).select(*TRADE_COLUMNS))
        finally:
            parsed.unpersist()

    def _process(self, spark: SparkSession, parsed: DataFrame, batch_id: int, p: JobParams) -> None:
        if "quarantine" in self.outputs:
            rejected = parsed.where(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "msg_ts", "value")
            self._write(rejected, self.output_path("quarantine"), batch_id)
        trades = parsed.where(F.col("reason").isNull()).select(*TRADE_COLUMNS)
        if "landed_trades" in self.outputs:
            self._write(trades.withColumn("day", utc_day(F.col("trade_timestamp"))), self.output_path("landed_trades"), batch_id)

        by_partition = trades.groupBy("msg_partition").agg(
            F.max("trade_timestamp").alias("top"), F.min("arrival_ms").alias("first"), F.max("arrival_ms").alias("last")
        )
        stats = by_partition.collect()
        tops, prior_clock = self._progress(spark, batch_id)
        prior_max = self._reached(tops)
        watermarked = self._watermarked(trades, tops)
        for r in stats:
            tops[r["msg_partition"]] = max(r["top"], tops.get(r["msg_partition"], r["top"]))
        new_max = self._reached(tops)
        clock = max((t for t in (prior_clock, *(r["last"] for r in stats)) if t is not None), default=None)

        live = self._live_keys(spark, batch_id, min((r["first"] for r in stats), default=None))
        # Dedup reads its input twice; cached, the watermarks are computed only once.
        marked = self._with_seeds(watermarked, trades, live).persist()
        kept = ttl_dedup(marked, p.ttl_ms).where(~F.col("_seed")).drop("_seed").persist()
        try:
            keys = kept.select("code", "sequential_id", "arrival_ms")
            keys = keys if live is None else keys.unionByName(live)
            self.save_state(
                keys.groupBy("code", "sequential_id").agg(F.max("arrival_ms").alias("arrival_ms")), "dedup", batch_id
            )
            self._emit_trades(kept, batch_id)
            self._emit_scores(kept, batch_id)
            self._fire_windows(spark, kept, batch_id, prior_max, new_max)
            if "scheduled_rankings" in self.outputs:
                self._publish_due(spark, kept, batch_id, prior_clock, clock)
        finally:
            kept.unpersist()
            marked.unpersist()
        reached = [(partition, top, clock) for partition, top in tops.items()]
        self.save_state(spark.createDataFrame(reached, "msg_partition int, top bigint, clock_ms bigint"), "progress", batch_id)
        self._drop_old_snapshots(spark, batch_id)

    def _progress(self, spark: SparkSession, batch_id: int) -> tuple[dict[int, int], int | None]:
        """Each partition's greatest event time, and the last arrival, before a batch."""
        progress = self.state_before(spark, "progress", batch_id)
        rows = progress.collect() if progress is not None else []
        return {r["msg_partition"]: r["top"] for r in rows}, max((r["clock_ms"] for r in rows), default=None)

    def closed_until(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None]:
        """The watermark and the last arrival before a batch; null before the first trade."""
        tops, clock = self._progress(spark, batch_id)
        reached = self._reached(tops)
        return None if reached is None else reached - self.params.delay_ms, clock

    def _reached(self, tops: dict[int, int]) -> int | None:
        """The event time that the watermark trails, from the partitions' maxima."""
        if self.partitions is None:
            return max(tops.values(), default=None)
        return min(tops.values()) if len(tops) == self.partitions else None

    def _watermarked(self, trades: DataFrame, tops: dict[int, int]) -> DataFrame:
        """Trades with the watermark met on arrival; ``tops`` are the maxima of earlier batches."""
        delay = self.params.delay_ms
        if self.partitions is not None:
            start = trades.sparkSession.createDataFrame(list(tops.items()), "msg_partition int, top long")
            return with_partition_min_watermark(trades, delay, self.partitions, start)
        watermarked = with_watermark(trades, delay)
        if not tops:
            return watermarked
        earlier = behind(F.lit(max(tops.values())), delay)
        return watermarked.withColumn("watermark_ms", F.greatest(F.col("watermark_ms"), earlier))

    def _live_keys(self, spark: SparkSession, batch_id: int, first_arrival: int | None) -> DataFrame | None:
        """Last kept arrival of each key whose retention reaches into this batch."""
        seen = self.state_before(spark, "dedup", batch_id)
        if seen is None or first_arrival is None:
            return seen
        return seen.where(F.col("arrival_ms") > F.lit(first_arrival - self.params.ttl_ms))

    def _with_seeds(self, watermarked: DataFrame, trades: DataFrame, live: DataFrame | None) -> DataFrame:
        """The batch's trades and, marked as ``_seed``, the live keys that they repeat."""
        marked = watermarked.withColumn("_seed", F.lit(False))
        if live is None:
            return marked
        seeds = live.join(trades.select("code", "sequential_id").distinct(), ["code", "sequential_id"], "left_semi")
        seeds = seeds.select(
            "*", F.lit(-1).alias("msg_partition"), F.lit(-1).cast("bigint").alias("msg_offset"), F.lit(True).alias("_seed")
        )
        return marked.unionByName(seeds, allowMissingColumns=True)

    def _emit_trades(self, kept: DataFrame, batch_id: int) -> None:
        p = self.params
        if "kept_trades" in self.outputs:
            self._write(kept.select(*TRADE_COLUMNS), self.output_path("kept_trades"), batch_id)
        if "late_trades" in self.outputs:
            k = open_windows(F.col("trade_timestamp"), F.col("watermark_ms"), p)
            late = kept.where(k == 0).select(
                *TRADE_COLUMNS,
                F.lit(p.windows_per_trade).cast("int").alias("missed_windows"),
                F.lit(True).alias("fully_late"),
            )
            self._write(late, self.output_path("late_trades"), batch_id)

    def _emit_scores(self, kept: DataFrame, batch_id: int) -> None:
        """Append the batch's own per-minute totals; readers add up the changes of a minute."""
        if "scores" in self.outputs:
            changes = minute_partials(kept).drop("minute_end").sortWithinPartitions("minute_start", "code")
            self._write(changes, self.output_path("scores"), batch_id)

    def _score_changes(self, spark: SparkSession) -> tuple[list[str], dict[int, str]]:
        """Folders with the changes of each batch once: merged ones, and by number the batches after them."""
        merged = finished_batches(spark, self.output_path("scores_merged"))
        upto = max(merged, default=-1)
        batches = finished_batches(spark, self.output_path("scores"))
        return list(merged.values()), {n: path for n, path in batches.items() if n > upto}

    def merge_scores(self, spark: SparkSession) -> int:
        """Merge the score changes of the batches since the last merge; returns how many.

        Run it now and then, one at a time, also beside the running stream.  The last
        batch is left out, as the stream may still repeat it.  Earlier merges are not read
        again.  Merged batches are no longer read, and can be deleted.
        """
        _, batches = self._score_changes(spark)
        done = sorted(batches)[:-1]
        if done:
            changes = spark.read.schema(SCORE_SCHEMA).parquet(*[batches[n] for n in done])
            merged = changes.groupBy("minute_start", "code").agg(*merge_aggs())
            self._write(merged.sortWithinPartitions("minute_start", "code"), self.output_path("scores_merged"), done[-1])
        return len(done)

    def scores(self, spark: SparkSession) -> DataFrame:
        """Current score of each minute and market: minute_start, code, totals, metric."""
        merged, batches = self._score_changes(spark)
        changes = spark.createDataFrame([], SCORE_SCHEMA)
        if merged or batches:
            changes = spark.read.schema(SCORE_SCHEMA).parquet(*merged, *batches.values())
        return with_metric(as_double(changes.groupBy("minute_start", "code").agg(*merge_aggs())))

    def _publish_due(self, spark: SparkSession, kept: DataFrame, batch_id: int, before: int | None, clock: int | None) -> None:
        """Rank every full minute that the arrival clock reached in this batch."""
        from tickflow.plans import trades as plan

        p = self.params
        due = due_partials(kept, p)
        waiting = self.state_before(spark, "due", batch_id)
        if waiting is not None:
            due = due.unionByName(waiting if before is None else waiting.where(F.col("last_due") > F.lit(before)))
        due = self.save_state(due.groupBy("code", "first_due", "last_due").agg(*merge_aggs()), "due", batch_id)
        if clock is not None:
            totals = due_totals(due, p).where(F.col("window_end") <= F.lit(clock))
            totals = totals if before is None else totals.where(F.col("window_end") > F.lit(before))
            self._write(plan.rank_flat(with_metric(totals), p), self.output_path("scheduled_rankings"), batch_id)

    def _fire_windows(
        self, spark: SparkSession, kept: DataFrame, batch_id: int, prior_max: int | None, new_max: int | None
    ) -> None:
        """Add the batch to the panes and emit every window whose end the watermark reached."""
        p = self.params
        close_from = None if prior_max is None else prior_max - p.delay_ms
        # inner windows of the fired outer windows reach back one more window size
        span = 2 * p.size_ms if "lines" in self.outputs else p.size_ms
        panes = (
            kept.withColumn("pane_start", pane_start(F.col("trade_timestamp"), p.slide_ms))
            .withColumn("open_count", open_windows(F.col("trade_timestamp"), F.col("watermark_ms"), p))
            .where(F.col("open_count") > 0)
            .groupBy("code", "pane_start", "open_count")
            .agg(*total_aggs())
        )
        waiting = self.state_before(spark, "panes", batch_id)
        if waiting is not None:
            if close_from is not None:
                waiting = waiting.where(F.col("pane_start") >= F.lit(close_from - span))
            panes = panes.unionByName(waiting).groupBy("code", "pane_start", "open_count").agg(*merge_aggs())
        panes = self.save_state(panes, "panes", batch_id)
        if new_max is None or new_max == prior_max:
            return
        close_to = new_max - p.delay_ms
        totals = rollup_panes(panes.where(F.col("pane_start") < F.lit(close_to)), p, "open_count")
        totals = totals.where(F.col("window_end") <= F.lit(close_to))
        fired = totals if close_from is None else totals.where(F.col("window_end") > F.lit(close_from))
        from tickflow.plans import trades as plan

        if "window_totals" in self.outputs:
            self._write(fired, self.output_path("window_totals"), batch_id)
        if {"rankings", "topic_records", "text"} & set(self.outputs):
            ranked = plan.rank_flat(with_metric(fired), p)
            if "rankings" in self.outputs:
                self._write(ranked, self.output_path("rankings"), batch_id)
            if "text" in self.outputs:
                lines = plan.ranking_lines(ranked).select("line")
                lines.write.mode("overwrite").text(os.path.join(self.output_path("text"), f"batch_id={batch_id}"))
            if "topic_records" in self.outputs:
                self._write(plan.topic_records(plan.nested_rankings(ranked)), self.output_path("topic_records"), batch_id)
                if self.topic:
                    write_topic(spark.read.parquet(f"{self.output_path('topic_records')}/batch_id={batch_id}"), self.topic)
        if "lines" in self.outputs:
            outer = plan.rewindow(totals, p)
            if close_from is not None:
                outer = outer.where(F.col("outer_end") > F.lit(close_from))
            outer = outer.where(F.col("outer_end") <= F.lit(close_to))
            lines = plan.rewindowed_lines(plan.rank_rewindowed(outer, p)).persist()
            try:
                self._write(lines, self.output_path("lines"), batch_id)
                # the same lines as plain text, the job's text output
                lines.select("line").write.mode("overwrite").text(
                    os.path.join(self.output_path("lines_text"), f"batch_id={batch_id}")
                )
            finally:
                lines.unpersist()

    # --- running ------------------------------------------------------------------

    def start(
        self,
        records: DataFrame,
        available_now: bool = True,
        interval: str = "1 minute",
        process: Callable[[DataFrame, int], None] | None = None,
    ) -> StreamingQuery:
        """Start the query: over what the source holds now, or live with one batch per ``interval``.

        ``process`` takes the place of ``process_batch``, for a job that builds on this one.
        """
        writer = records.writeStream.foreachBatch(process or self.process_batch).option(
            "checkpointLocation", os.path.join(self.checkpoint_dir, "offsets")
        )
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    def read_output(self, spark: SparkSession, name: str) -> DataFrame:
        """All batches of one output, without its partition column."""
        if name == "scores":
            return self.scores(spark)
        path = self.output_path(name)
        return spark.read.option("basePath", path).parquet(path).drop("batch_id")
