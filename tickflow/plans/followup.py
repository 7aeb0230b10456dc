"""Reports that look back at the feed and its rankings: conflicts, gaps, late trades, prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.operators.dedup import ttl_dedup
from tickflow.operators.eventtime import closed_by, max_event_time, open_windows, pane_start
from tickflow.operators.totals import signed_amount, window_totals, with_metric
from tickflow.params import MINUTE_MS, JobParams, materialize
from tickflow.plans import trades as plan
from tickflow.plans.monitoring import candles
from tickflow.sources.tables import trade_records

DEFAULT = JobParams()
CONTENT = ("trade_price", "trade_volume", "trade_timestamp", "ask_bid")
OFFSETS_PER_BLOCK = 1_000_000
HORIZONS = (5, 15, 60)


def conflicts(trades: DataFrame) -> DataFrame:
    """Trades whose copies differ in price, volume, time or side: copies, the differing
    fields, and the signed amount of the first and the last copy to arrive."""
    arrival = F.struct("arrival_ms", "msg_partition", "msg_offset")
    differs = [F.when(F.min(c) != F.max(c), F.lit(c)) for c in CONTENT]
    return (
        trades.groupBy("code", "sequential_id")
        .agg(
            F.count("*").alias("copies"),
            F.array_compact(F.array(*differs)).alias("differing"),
            F.min_by(signed_amount(), arrival).alias("first_amount"),
            F.max_by(signed_amount(), arrival).alias("last_amount"),
        )
        .where(F.size("differing") > 0)
    )


def offset_gaps(records: DataFrame, block: int = OFFSETS_PER_BLOCK) -> DataFrame:
    """Runs of offsets missing between a topic partition's least and greatest, with the
    arrival times of the records around them.

    Offsets are compared within blocks, and the ends of blocks with each other, so a
    partition is spread over many tasks.
    """
    part = F.floor(F.col("msg_offset") / F.lit(block)).alias("block")
    rows = records.select("msg_partition", part, F.struct("msg_offset", "msg_ts").alias("at"))
    within = Window.partitionBy("msg_partition", "block").orderBy("at")
    inside = rows.select("msg_partition", F.lag("at").over(within).alias("before"), F.col("at").alias("after"))
    blocks = rows.groupBy("msg_partition", "block").agg(F.min("at").alias("after"), F.max("at").alias("last"))
    between = blocks.select(
        "msg_partition", F.lag("last").over(Window.partitionBy("msg_partition").orderBy("block")).alias("before"), "after"
    )
    missing = F.col("after.msg_offset") - F.col("before.msg_offset") - 1
    return inside.unionByName(between).where(missing > 0).select(
        "msg_partition",
        (F.col("before.msg_offset") + 1).alias("first_missing"),
        (F.col("after.msg_offset") - 1).alias("last_missing"),
        missing.alias("missing"),
        F.col("before.msg_ts").alias("before_ts"),
        F.col("after.msg_ts").alias("after_ts"),
    )


def late_impact(trades: DataFrame, params: JobParams = DEFAULT) -> DataFrame:
    """Per closed window: trades it missed, and how its published ranking differs from the
    one that counts them.  ``trades`` carry the watermark met on arrival."""
    kept = materialize(ttl_dedup(trades, params.ttl_ms))

    def ranks(name: str, watermark: str | None) -> DataFrame:
        totals = with_metric(window_totals(kept, params, watermark)).where(closed_by(F.col("window_end"), trades, params))
        return plan.rank_flat(totals, params).select("window_start", "code", F.col("rank").alias(name))

    both = ranks("published", "watermark_ms").join(ranks("full", None), ["window_start", "code"], "full")

    def codes(condition: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.expr(condition), F.col("code"))))

    found = both.groupBy("window_start").agg(
        codes("published is null").alias("missed_codes"),
        codes("full is null").alias("undue_codes"),
        F.count_if(F.col("published") != F.col("full")).cast("int").alias("moved"),
    )
    reached = open_windows(F.col("trade_timestamp"), F.col("watermark_ms"), params)
    late = kept.groupBy(pane_start(F.col("trade_timestamp"), params.slide_ms).alias("pane"), reached.alias("reached")).count()
    late = late.where(F.col("reached") < params.windows_per_trade)
    back = F.explode(F.sequence("reached", F.lit(params.windows_per_trade - 1)))
    late = late.select("pane", "count", back.alias("back"))
    missed = late.groupBy((F.col("pane") - F.col("back") * F.lit(params.slide_ms)).alias("window_start")).agg(F.sum("count").alias("late"))
    return found.join(missed, "window_start", "left").select(
        "window_start",
        (F.col("window_start") + F.lit(params.size_ms)).alias("window_end"),
        F.coalesce("late", F.lit(0)).alias("late_trades"),
        "missed_codes",
        "undue_codes",
        "moved",
    )


def price_followup(ranking: DataFrame, prices: DataFrame, until: Column, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per rank and horizon in minutes: price changes from the window end on, their mean and
    the share of rises.  ``prices`` are one-minute candles; changes after ``until`` are open."""
    asked = ranking.select("rank", "code", "window_end", F.explode(F.array(*map(F.lit, (0, *horizons)))).alias("horizon_min"))
    asked = asked.withColumn("time", F.col("window_end") + F.col("horizon_min") * F.lit(MINUTE_MS))
    closes = prices.select("code", (F.col("minute_start") + F.lit(MINUTE_MS)).alias("time"), "close")
    # A market has one candle a minute at most; those that end by a time come before its question.
    so_far = Window.partitionBy("code").orderBy("time", F.col("horizon_min").asc_nulls_first())
    rows = asked.unionByName(closes, allowMissingColumns=True).withColumn("price", F.last("close", True).over(so_far))
    entry = Window.partitionBy("code", "window_end")
    rows = rows.where("horizon_min is not null").withColumn("base", F.max(F.when(F.col("horizon_min") == 0, F.col("price"))).over(entry))
    change = F.col("price") / F.col("base") - 1
    changes = rows.where((F.col("horizon_min") > 0) & F.col("base").isNotNull() & (F.col("time") <= until))
    return changes.groupBy("rank", "horizon_min").agg(
        F.count("*").alias("entries"), F.avg(change).alias("mean_change"), F.avg((change > 0).cast("int")).alias("risen_share")
    )


def trade_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Trades that were sent again with other content."""
    return conflicts(plan.decoded_trades(trade_records(spark, folder)))


def archive_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Records missing from the archived topic."""
    return offset_gaps(trade_records(spark, folder))


def ranking_late_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What dropping late trades changed in each published ranking."""
    return late_impact(plan.watermarked_trades(trade_records(spark, folder), DEFAULT))


def ranking_price_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Whether highly ranked markets went on rising."""
    trades = plan.watermarked_trades(trade_records(spark, folder), DEFAULT)
    prices = candles(ttl_dedup(trades, DEFAULT.ttl_ms))
    return price_followup(plan.rank_watermarked(trades, DEFAULT), prices, max_event_time(trades))
