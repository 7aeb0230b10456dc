"""Reports for watching the feed and the rankings: market activity, price candles, ranking
churn, daily leaders, delivery to the dashboard, feed health and silent partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions.decode import TRADE_COLUMNS, parse_records
from tickflow.operators.dashboard import delivered_rankings
from tickflow.operators.dedup import ttl_dedup_flags
from tickflow.operators.eventtime import behind, distinct_records, open_windows, pane_start, with_watermark
from tickflow.operators.totals import as_double, exact_sum, is_buy
from tickflow.params import JobParams, materialize
from tickflow.plans import trades as plan
from tickflow.sources.tables import ranking_posts, trade_records

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DEFAULT = JobParams()


def activity(kept: DataFrame) -> DataFrame:
    """Per (hour, code): trades, share of buys, and the trade with the largest price * volume."""
    amount = F.col("trade_price") * F.col("trade_volume")
    # The complement of a trade number falls as the number rises, so equal amounts give the smallest.
    largest = F.struct(amount.alias("amount"), F.bitwise_not("sequential_id").alias("number"))
    return (
        kept.groupBy(pane_start(F.col("trade_timestamp"), HOUR_MS).alias("hour_start"), "code")
        .agg(F.count("*").alias("trades"), F.avg(is_buy().cast("int")).alias("buy_share"), F.max(largest).alias("_top"))
        .select(
            "hour_start",
            "code",
            "trades",
            "buy_share",
            F.col("_top.amount").alias("largest_amount"),
            F.bitwise_not("_top.number").alias("largest_sequential_id"),
        )
    )


def candles(kept: DataFrame) -> DataFrame:
    """Per (minute, code): open, high, low and close price, volume, value and trades.

    Trades without a usable price, which the decoder sets to 0, are left out.  Trades are
    ordered by event time, number and arrival.
    """
    order = F.struct("trade_timestamp", "sequential_id", "arrival_ms", "msg_partition", "msg_offset")
    price = F.col("trade_price")
    sums = kept.where(price > 0).groupBy(pane_start(F.col("trade_timestamp"), MINUTE_MS).alias("minute_start"), "code").agg(
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        exact_sum(F.col("trade_volume")).alias("volume"),
        exact_sum(price * F.col("trade_volume")).alias("value"),
        F.count("*").alias("trade_count"),
    )
    return as_double(sums, ("volume", "value"))


def daily_leaders(history: DataFrame) -> DataFrame:
    """Per (day, code) of a ranking history: windows ranked and won, best rank, longest run.

    In a run each window ends one minute after the one before.
    """
    place = F.row_number().over(Window.partitionBy("day", "code").orderBy("window_end"))
    runs = (
        history.withColumn("run", F.col("window_end") - place * F.lit(MINUTE_MS))
        .groupBy("day", "code", "run")
        .agg(F.count("*").alias("length"), F.count_if(F.col("rank") == 1).alias("first"), F.min("rank").alias("best"))
    )
    markets = runs.groupBy("day", "code").agg(
        F.sum("length").alias("windows_ranked"),
        F.sum("first").alias("windows_first"),
        F.min("best").alias("best_rank"),
        F.max("length").alias("longest_run"),
    )
    days = history.groupBy("day").agg(F.count_distinct("window_end").alias("day_windows"))
    return markets.join(days, "day")


def delivery(ranking: DataFrame, posts: DataFrame) -> DataFrame:
    """Per window of computed rankings or well-formed posts: whether the dashboard got the ranking.

    "same" needs equal ranks and codes in the same order; the last post of a window counts.
    """
    entry = F.struct("position", F.col("rank").cast("double").alias("rank"), "code")
    computed = ranking.groupBy("window_start", "window_end").agg(F.array_sort(F.collect_list(entry)).alias("_c"))
    computed = computed.select(
        "window_start",
        "window_end",
        F.transform("_c", lambda e: F.struct(e["rank"].alias("rank"), e["code"].alias("code"))).alias("computed"),
    )
    both = computed.join(delivered_rankings(posts), ["window_start", "window_end"], "full")

    def codes(pairs: str) -> Column:
        return F.coalesce(F.array_distinct(F.col(f"{pairs}.code")), F.array().cast("array<string>"))

    return both.select(
        "window_start",
        "window_end",
        F.when(F.col("received").isNull(), "missing")
        .when(F.col("computed").isNull(), "unexpected")
        .when(F.col("computed") == F.col("received"), "same")
        .otherwise("differs")
        .alias("status"),
        F.coalesce("posts", F.lit(0).cast("bigint")).alias("posts"),
        "first_received_at",
        F.size(codes("computed")).alias("computed_codes"),
        F.size(codes("received")).alias("received_codes"),
        F.size(F.array_intersect(codes("computed"), codes("received"))).alias("common_codes"),
    )


def health(records: DataFrame, params: JobParams) -> DataFrame:
    """Per arrival minute: records, rejects, dropped copies, late and lost trades, markets and median lag."""
    parsed = materialize(distinct_records(parse_records(records, keep_value=False)))
    trades = parsed.where(F.col("reason").isNull()).select(*TRADE_COLUMNS)
    flags = ttl_dedup_flags(materialize(with_watermark(trades, params.delay_ms)), params.ttl_ms)
    still_open = open_windows(F.col("trade_timestamp"), F.col("watermark_ms"), params)
    minute = pane_start(F.col("arrival_ms"), MINUTE_MS).alias("minute_start")
    accepted = flags.groupBy(minute).agg(
        F.count_if(~F.col("kept")).alias("copies"),
        F.count_if(F.col("kept") & (still_open < params.windows_per_trade)).alias("late"),
        F.count_if(F.col("kept") & (still_open == 0)).alias("lost"),
        F.expr("percentile_disc(0.5) within group (order by arrival_ms - trade_timestamp)").cast("bigint").alias("lag_ms"),
    )
    # Markets are counted from one row per minute and code.
    markets = trades.select(minute, "code").distinct().groupBy("minute_start").agg(F.count("*").alias("markets"))
    totals = parsed.groupBy(minute).agg(F.count("*").alias("records"), F.count("reason").alias("rejected"))
    counts = ["copies", "late", "lost", "markets"]
    joined = totals.join(accepted, "minute_start", "left").join(markets, "minute_start", "left").fillna(0, counts)
    return joined.select("minute_start", "records", "rejected", *counts, "lag_ms")


def churn(ranking: DataFrame) -> DataFrame:
    """Per ranking but the first: codes that entered or left against the ranking before it.

    The only unpartitioned step holds one row per published window.
    """
    windows = ranking.groupBy("window_start", "window_end").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    before = Window.orderBy("window_start")
    pairs = windows.withColumn("previous_end", F.lag("window_end").over(before)).withColumn(
        "previous", F.lag("codes").over(before)
    )
    return pairs.where("previous is not null").select(
        "window_start",
        "window_end",
        "previous_end",
        F.array_sort(F.array_except("codes", "previous")).alias("entered_codes"),
        F.array_sort(F.array_except("previous", "codes")).alias("left_codes"),
        F.size(F.array_intersect("codes", "previous")).alias("stayed"),
    )


def silent_spans(records: DataFrame, trades: DataFrame, threshold_ms: int, delay_ms: int) -> DataFrame:
    """Per topic partition, spans longer than the threshold in which no trade arrived.

    Arrivals are first reduced to one row per partition and threshold interval: a longer
    gap never lies within one.
    """
    interval = F.floor(F.col("arrival_ms") / F.lit(threshold_ms)).alias("interval")
    seen = materialize(
        trades.groupBy("msg_partition", interval).agg(
            F.min("arrival_ms").alias("first"), F.max("arrival_ms").alias("last"), F.max("trade_timestamp").alias("top")
        )
    )
    feed_start, feed_end = seen.select(F.min("first")).scalar(), seen.select(F.max("last")).scalar()
    along = Window.partitionBy("msg_partition").orderBy("interval")
    after = seen.select(
        "msg_partition",
        F.col("last").alias("gap_start"),
        F.lead("first").over(along).alias("next"),
        behind(F.max("top").over(along), delay_ms).alias("watermark_ms"),
    )
    starts = seen.groupBy("msg_partition").agg(F.min("first").alias("next"))
    before = (
        records.select("msg_partition")
        .distinct()
        .join(starts, "msg_partition", "left")
        .select("msg_partition", feed_start.alias("gap_start"), "next", F.lit(None).cast("bigint").alias("watermark_ms"))
    )
    gap_end = F.coalesce("next", feed_end)
    return (
        after.union(before)
        .select(
            "msg_partition",
            "gap_start",
            gap_end.alias("gap_end"),
            (gap_end - F.col("gap_start")).alias("gap_ms"),
            F.col("next").isNotNull().alias("resumed"),
            "watermark_ms",
        )
        .where(F.col("gap_ms") > threshold_ms)
    )


def market_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and hour: trades, buy share and the largest single trade."""
    return activity(plan.retained_trades(trade_records(spark, folder), DEFAULT))


def ranking_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: the markets that entered or left the top ranks since the window before."""
    return churn(plan.aligned_ranking(trade_records(spark, folder), DEFAULT))


def feed_gaps(spark: SparkSession, folder: str, threshold_ms: int = 60_000) -> DataFrame:
    """Per topic partition: spans above the threshold without a trade, and the watermark they hold back."""
    records = trade_records(spark, folder)
    return silent_spans(records, plan.decoded_trades(records), threshold_ms, DEFAULT.delay_ms)


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute: throughput, rejects, copies, late and lost trades, active markets and typical delay."""
    return health(trade_records(spark, folder), DEFAULT)


def ranking_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per window: whether the dashboard received the ranking computed from the feed."""
    return delivery(plan.aligned_ranking(trade_records(spark, folder), DEFAULT), ranking_posts(spark, folder))
