"""Watch over the dashboard: rankings that it did not receive in time.

One streaming query takes the trade topic and the dashboard's posts together.  The trade job
publishes rankings from the trades; each then waits for a sound post of its window.  When
the arrival clock passes the deadline, a ranking that got none in time is reported, once.
The clock is that of the trades, so a dashboard that falls silent is reported too.

What is awaited and what was delivered are small tables, one snapshot per batch, beside the
state of the trade job; a repeated or restarted batch gives the same reports.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.dashboard import delivered_rankings
from tickflow.sources.stream import RECORD_SCHEMA
from tickflow.streaming.trade_job import TradeStreamJob, path_exists

WINDOW = ("window_start", "window_end")
POST_SCHEMA = "post_id bigint, received_at timestamp, content_type string, body string"
MISSED = "window_start bigint, window_end bigint, published_at bigint"


def closing_times(trades: DataFrame, ends: DataFrame, delay_ms: int, slide_ms: int) -> DataFrame:
    """``ends`` (window_start, window_end) with published_at: when the watermark closed each window.

    That is the arrival of the first trade with an event time of the end plus the delay or
    later.  Trades are reduced to the first arrival per slide before they meet the ends.
    """
    closes = F.floor((F.col("trade_timestamp") - F.lit(delay_ms)) / F.lit(slide_ms)) * F.lit(slide_ms)
    first = trades.groupBy(closes.alias("window_end")).agg(F.min("arrival_ms").alias("arrival_ms"))
    rows = first.unionByName(ends, allowMissingColumns=True)
    later = Window.orderBy(F.col("window_end").desc())
    return rows.withColumn("published_at", F.min("arrival_ms").over(later)).where("window_start is not null").select(*WINDOW, "published_at")


@dataclass
class DeliveryWatch:
    """Reports rankings of ``job`` without a post within ``patience_ms`` of publication."""

    job: TradeStreamJob
    patience_ms: int = 60_000

    def __post_init__(self) -> None:
        if "rankings" not in self.job.outputs:
            raise ValueError("the watched job must write rankings")
        self.path = self.job.output_path("missed_deliveries")

    def _kept(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        left = self.job.state_before(spark, name, batch_id)
        return spark.createDataFrame([], schema) if left is None else left

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark, params = batch.sparkSession, self.job.params
        records = batch.where(F.col("msg_ts").isNotNull()).select(*RECORD_SCHEMA.names)

        def await_published(trades: DataFrame) -> None:
            awaited = self._kept(spark, "awaited", batch_id, MISSED)
            published = os.path.join(self.job.output_path("rankings"), f"batch_id={batch_id}")
            if path_exists(spark, published):
                ends = spark.read.parquet(published).select(*WINDOW).distinct()
                awaited = awaited.unionByName(closing_times(trades, ends, params.delay_ms, params.slide_ms))
            self.job.save_state(awaited, "awaited_now", batch_id)

        self.job.process_batch(records, batch_id, await_published)
        # The rest of the batch reads the written copy.
        awaited = self.job.state_before(spark, "awaited_now", batch_id + 1)
        posts = delivered_rankings(batch.where(F.col("post_id").isNotNull())).select(
            *WINDOW, F.unix_millis("first_received_at").alias("received_ms")
        )
        delivered = self._kept(spark, "delivered", batch_id, "window_start bigint, window_end bigint, received_ms bigint")
        delivered = delivered.unionByName(posts).groupBy(*WINDOW).agg(F.min("received_ms").alias("received_ms"))
        closed, clock = self.job.closed_until(spark, batch_id + 1)
        deadline = F.col("published_at") + F.lit(self.patience_ms)
        due = F.coalesce(deadline <= F.lit(clock), F.lit(False))
        in_time = F.coalesce(F.col("received_ms") <= deadline, F.lit(False))
        missed = awaited.where(due).join(delivered, [*WINDOW], "left").where(~in_time)
        missed.select(*WINDOW, "published_at").write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))
        waiting = awaited.where(~due)
        self.job.save_state(waiting, "awaited", batch_id)
        # A post matters while its window is awaited or may still be published.
        still = delivered.join(waiting.select(*WINDOW, F.lit(True).alias("waits")), [*WINDOW], "left")
        still = still.where(F.col("waits") | F.coalesce(F.col("window_end") > F.lit(closed), F.lit(True))).drop("waits")
        self.job.save_state(still, "delivered", batch_id)

    def start(self, records: DataFrame, posts: DataFrame, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
        """Start the query over both streams; see ``TradeStreamJob.start``."""
        both = records.unionByName(posts, allowMissingColumns=True)
        return self.job.start(both, available_now, interval, self.process_batch)

    def read_missed(self, spark: SparkSession) -> DataFrame:
        """All reports: window_start, window_end, published_at."""
        return spark.read.schema(MISSED).parquet(self.path).select(*WINDOW, "published_at")
