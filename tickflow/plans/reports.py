"""Batch reports over a folder of feed tables, one function per report.

Each function takes a SparkSession and the folder holding the tables
(``trade_messages``, ``ranking_posts``, ``daily_totals`` as Parquet) and
returns a DataFrame; reports that read a result several times write it to the
checkpoint folder while they are built.  Defaults are the live job's: 5-minute windows
sliding by 1 minute, 5 s watermark delay, 10-minute dedup retention, top 20.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.decode import TRADE_COLUMNS, parse_records
from tickflow.functions.render import display_number
from tickflow.operators import dashboard
from tickflow.operators.dedup import ttl_dedup
from tickflow.operators.eventtime import closed_by, explode_windows
from tickflow.operators.long_windows import long_window_totals
from tickflow.operators.ranking import rank_by_metric
from tickflow.operators.totals import (
    TOTAL_COLUMNS,
    as_double,
    buy_sell_window_totals,
    day_totals,
    merge_aggs,
    minute_partials,
    minute_totals,
    signed_amount,
    total_aggs,
    utc_day,
    window_totals,
    with_metric,
)
from tickflow.params import JobParams, materialize
from tickflow.plans import trades as plan
from tickflow.sources.tables import daily_totals, ranking_posts, trade_records

DEFAULT = JobParams()
# Arrivals of one trade that a single task walks; trades with more are spread over many tasks.
CROWD = 100_000
HOURLY = JobParams(size_ms=300 * 60_000, slide_ms=60 * 60_000)
LAST_DAY = JobParams(size_ms=24 * 60 * 60_000)

# --- decoding -----------------------------------------------------------------


def decoded_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records as typed trades: the six fields, partition, offset, arrival_ms."""
    return plan.decoded_trades(trade_records(spark, folder)).select(*TRADE_COLUMNS)


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records the decoder rejects, raw bytes unchanged (the quarantine)."""
    bad = parse_records(trade_records(spark, folder)).where(F.col("reason").isNotNull())
    return plan.records_once(bad).select("msg_partition", "msg_offset", "msg_ts", "value")


def reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per reason (first reason that applies)."""
    bad = parse_records(trade_records(spark, folder), keep_value=False).where(F.col("reason").isNotNull())
    return plan.records_once(bad).groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))


def coerced_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records where at least one of the six values had the wrong JSON type."""
    parsed = parse_records(trade_records(spark, folder), with_coercions=True, keep_value=False)
    coerced = parsed.where(F.col("reason").isNull() & (F.col("coerced_fields") > 0))
    return plan.records_once(coerced).select(
        "msg_partition",
        "msg_offset",
        "code",
        "trade_price",
        "trade_volume",
        "trade_timestamp",
        "ask_bid",
        "sequential_id",
        F.col("coerced_fields").cast("int").alias("coerced_fields"),
    )


def signed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded trade's signed money flow: +price*volume for "BID", minus otherwise."""
    return plan.decoded_trades(trade_records(spark, folder)).select(
        "msg_partition", "msg_offset", "code", signed_amount().alias("signed_amount")
    )


# --- event time, dedup, windows ------------------------------------------------


def arrival_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Per decoded record: the watermark in force at its arrival and whether it was late."""
    w = plan.watermarked_trades(trade_records(spark, folder), DEFAULT)
    return w.select(
        "msg_partition",
        "msg_offset",
        "trade_timestamp",
        "watermark_ms",
        F.coalesce(F.col("watermark_ms") > F.col("trade_timestamp"), F.lit(False)).alias("late"),
    )


def first_trade_copies(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival of each (code, sequential_id), whatever later copies carry."""
    return plan.first_copies(trade_records(spark, folder)).select(*TRADE_COLUMNS)


def retention_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Trades kept by the 10-minute retention dedup on arrival time."""
    trades = plan.decoded_trades(trade_records(spark, folder))
    return ttl_dedup(trades, DEFAULT.ttl_ms, crowd=CROWD).select(*TRADE_COLUMNS)


def copies_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per (UTC trade day, code): trade rows, copies dropped by dedup, readmitted copies."""
    flags = plan.dedup_flags(trade_records(spark, folder), DEFAULT)
    return (
        flags.withColumn("day", utc_day(F.col("trade_timestamp")))
        .groupBy("day", "code")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum((~F.col("kept")).cast("bigint")).alias("copies"),
            F.sum(F.col("readmitted").cast("bigint")).alias("readmitted"),
        )
    )


def trade_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded trade in each of its 5-minute windows sliding by 1 minute."""
    trades = plan.decoded_trades(trade_records(spark, folder))
    return explode_windows(trades, "trade_timestamp", DEFAULT).select(
        "msg_partition", "msg_offset", "window_start", "window_end"
    )


def open_trade_windows(spark: SparkSession, folder: str) -> DataFrame:
    """(kept trade, window) pairs for windows still open when the trade arrived."""
    kept = plan.kept_trades(trade_records(spark, folder), DEFAULT)
    return plan.trade_windows(kept, DEFAULT).where(F.col("open")).select(
        "msg_partition", "msg_offset", "window_start", "window_end"
    )


def fired_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows the live job fired (closed by the final watermark), with codes and trades."""

    trades = plan.watermarked_trades(trade_records(spark, folder), DEFAULT)
    pairs = plan.trade_windows(ttl_dedup(trades, DEFAULT.ttl_ms), DEFAULT).where(F.col("open"))
    return (
        pairs.where(closed_by(F.col("window_end"), trades, DEFAULT))
        .groupBy("window_start", "window_end")
        .agg(F.count_distinct("code").alias("codes"), F.count(F.lit(1)).alias("trade_count"))
    )


def late_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Kept trades that missed at least one window, with missed_windows and fully_late."""
    return plan.late_kept_trades(trade_records(spark, folder), DEFAULT)


def watermark_delay_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """For candidate delays 1, 5, 30, 60, 300 s: kept trades, partly late, fully late.

    The greatest earlier event time is computed once; each delay only shifts it.
    """
    from tickflow.operators.eventtime import open_windows

    delays = [1_000, 5_000, 30_000, 60_000, 300_000]
    records = trade_records(spark, folder)
    kept = plan.kept_trades(records, JobParams(delay_ms=0))  # watermark_ms = greatest earlier event time
    n = DEFAULT.windows_per_trade
    aggs = [F.count(F.lit(1)).alias("kept_trades")]
    for d in delays:
        k = open_windows(F.col("trade_timestamp"), F.col("watermark_ms") - F.lit(d), DEFAULT)
        aggs.append(F.sum(((k > 0) & (k < n)).cast("bigint")).alias(f"p{d}"))
        aggs.append(F.sum((k == 0).cast("bigint")).alias(f"f{d}"))
    totals = kept.agg(*aggs)
    rows = ", ".join(f"{d}L, p{d}, f{d}" for d in delays)
    return totals.selectExpr(
        "kept_trades", f"stack({len(delays)}, {rows}) as (delay_ms, partly_late, fully_late)"
    ).select("delay_ms", "kept_trades", "partly_late", "fully_late")


# --- totals ----------------------------------------------------------------------


def window_trade_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per (window, code) totals of trades counted in windows open at their arrival."""
    kept = plan.kept_trades(trade_records(spark, folder), DEFAULT)
    return window_totals(kept, DEFAULT)


def flow_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Window totals with metric = sum_trade_volume * sum_trade_amount."""
    return plan.flow_totals(trade_records(spark, folder), DEFAULT).select(
        "window_start", "window_end", "code", *TOTAL_COLUMNS, "metric"
    )


def buy_sell_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per (window, code): buy and sell volume, amount and count beside each other."""
    kept = plan.kept_trades(trade_records(spark, folder), DEFAULT)
    return buy_sell_window_totals(kept, DEFAULT)


def merged_partial_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Window totals built per topic partition, then merged field by field."""
    kept = plan.kept_trades(trade_records(spark, folder), DEFAULT)
    pairs = plan.trade_windows(kept, DEFAULT).where(F.col("open"))
    partials = pairs.groupBy("msg_partition", "window_start", "window_end", "code").agg(*total_aggs())
    merged = partials.groupBy("window_start", "window_end", "code").agg(*merge_aggs())
    return as_double(merged.select("window_start", "window_end", "code", *TOTAL_COLUMNS))


def minute_trade_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per (minute, code) tumbling totals of all kept trades, late ones included."""
    kept = plan.retained_trades(trade_records(spark, folder), DEFAULT)
    return minute_totals(kept)


def pane_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute sliding totals summed from one-minute panes (no lateness rule)."""
    return plan.pane_totals(trade_records(spark, folder), DEFAULT)


def rolling_day_totals(spark: SparkSession, folder: str, params: JobParams = LAST_DAY) -> DataFrame:
    """Totals of the last 24 hours per market at every full minute, late trades included.

    One row per market and minute with a trade in the 24 hours before it, up to the last
    minute that the watermark has passed.
    """
    trades = materialize(plan.decoded_trades(trade_records(spark, folder)))
    panes = minute_partials(ttl_dedup(trades, params.ttl_ms), params.slide_ms)
    totals = long_window_totals(panes.withColumnRenamed("minute_start", "pane_start"), params)
    return totals.where(closed_by(F.col("window_end"), trades, params))


def daily_trade_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per (UTC day, code) totals of all kept trades, late ones included."""
    return day_totals(plan.retained_trades(trade_records(spark, folder), DEFAULT))


def provisional_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current per-minute score per market: minute totals with metric."""
    return with_metric(minute_trade_totals(spark, folder)).select(
        "minute_start", "code", *TOTAL_COLUMNS, "metric"
    )


# --- ranking ---------------------------------------------------------------------


def ordered_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Every (window, code) with its position and anchored rank; no cut."""
    totals = plan.flow_totals(trade_records(spark, folder), DEFAULT)
    return rank_by_metric(totals, ["window_start"], ("code",), "metric").select(*plan.RANKING_COLUMNS)


def near_tie_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Anchored epsilon rank on a stand-in metric full of near ties:
    (trade_count mod 64) * 0.6e-9 per (window, code)."""
    totals = window_trade_totals(spark, folder).withColumn(
        "metric", F.pmod(F.col("trade_count"), F.lit(64)).cast("double") * F.lit(0.6e-9)
    )
    return rank_by_metric(totals, ["window_start"], ("code",), "metric").select(
        "window_start", "window_end", "code", "metric", "position", "rank"
    )


def top_ranks_with_ties(spark: SparkSession, folder: str, top_n: int = 3) -> DataFrame:
    """Rank <= N per window on a tie-rich stand-in metric (trade_count); ties kept."""
    totals = window_trade_totals(spark, folder).withColumn("metric", F.col("trade_count").cast("double"))
    return rank_by_metric(totals, ["window_start"], ("code",), "metric", max_rank=top_n).select(
        "window_start", "window_end", "code", "metric", "position", "rank"
    )


def aligned_ranking(spark: SparkSession, folder: str, params: JobParams = DEFAULT) -> DataFrame:
    """One ranking per closed window, one row per market, rank <= N with ties."""
    return plan.aligned_ranking(trade_records(spark, folder), params)


def partition_watermark_ranking(spark: SparkSession, folder: str, params: JobParams = DEFAULT) -> DataFrame:
    """The aligned ranking judged by a per-partition consumer's watermark: the minimum
    over topic partitions of each one's greatest event time, with no idleness
    handling.  A partition that lags or falls silent holds every window open."""
    from tickflow.operators.partition_watermark import partition_min_close, with_partition_min_watermark

    records = trade_records(spark, folder)
    partitions = records.select("msg_partition").distinct().count()
    trades = materialize(plan.decoded_trades(records))
    kept = ttl_dedup(with_partition_min_watermark(trades, params.delay_ms, partitions), params.ttl_ms)
    totals = with_metric(window_totals(kept, params))
    totals = totals.where(F.col("window_end") <= partition_min_close(trades, params.delay_ms, partitions))
    return plan.rank_flat(totals, params)


def hourly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The aligned ranking over 5-hour windows sliding hourly, every window included."""
    return plan.aligned_ranking(trade_records(spark, folder), HOURLY, closed_only=False)


def nonempty_rankings(spark: SparkSession, folder: str, top_n: int = 20) -> DataFrame:
    """Windows that still hold at least one entry after the cut, with their entry count."""
    if top_n <= 0:
        return spark.createDataFrame([], "window_start bigint, window_end bigint, entries int")
    ranked = plan.aligned_ranking(trade_records(spark, folder), JobParams(top_n=top_n))
    return ranked.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).cast("int").alias("entries"))


def nested_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """One record per ranking: entries in display order, stamped with the window end."""
    flat = aligned_ranking(spark, folder)
    return plan.nested_rankings(flat)


def ranking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each aligned ranking as its one-line text record."""
    return plan.ranking_lines(aligned_ranking(spark, folder))


def ranking_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each aligned ranking as the JSON document the dashboard reads."""
    return plan.ranking_json(nested_rankings(spark, folder)).select("window_start", "json")


def ranking_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each ranking as a keyed topic record: key = window end, value = the JSON document."""
    return plan.topic_records(nested_rankings(spark, folder))


def rewindowed_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Inner window totals gathered, unmerged, into outer sliding windows."""
    totals = window_trade_totals(spark, folder)
    return plan.rewindow(totals, DEFAULT)


def rewindowed_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each outer window's gathered inner totals; a market may hold several entries."""
    return plan.rewindowed_ranking(trade_records(spark, folder), DEFAULT, closed_only=False)


def rewindowed_job_lines(spark: SparkSession, folder: str, params: JobParams = DEFAULT) -> DataFrame:
    """The twice-windowed job: one text line per fired outer window."""
    ranked = plan.rewindowed_ranking(trade_records(spark, folder), params, closed_only=True)
    return plan.rewindowed_lines(ranked)


def feed_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per market: trade count and approximate 50th/90th/99th percentiles of feed lag."""
    first = plan.first_copies(trade_records(spark, folder))
    lag = (F.col("arrival_ms") - F.col("trade_timestamp")).cast("bigint")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return first.groupBy("code").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q")).select(
        "code",
        "trades",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p90_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


# --- dashboard ---------------------------------------------------------------------


def latest_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The ranking the dashboard holds after all posts: the last one received."""
    return dashboard.latest_state(ranking_posts(spark, folder))


def dashboard_states(spark: SparkSession, folder: str) -> DataFrame:
    """What the dashboard showed after each post; flags posts that moved it backwards."""
    return dashboard.states_after_posts(ranking_posts(spark, folder))


def post_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each received post against the expected body shape, and repeats."""
    return dashboard.validate_posts(ranking_posts(spark, folder))


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard table of the latest ranking, numbers as displayed, with medals."""
    latest = latest_ranking(spark, folder)
    rows = latest.select(
        "window_start",
        "window_end",
        F.size("entries").cast("int").alias("entry_count"),
        F.posexplode("entries").alias("_i", "e"),
    )
    medal = (
        F.when(F.col("e.rank") == 1, F.lit("gold"))
        .when(F.col("e.rank") == 2, F.lit("silver"))
        .when(F.col("e.rank") == 3, F.lit("bronze"))
    )
    return rows.select(
        (F.col("_i") + 1).cast("int").alias("position"),
        F.col("e.rank").alias("rank"),
        F.col("e.code").alias("code"),
        display_number(F.col("e.volume"), 2).alias("volume"),
        display_number(F.col("e.amount"), 0).alias("amount"),
        display_number(F.col("e.metric"), 2).alias("metric"),
        medal.alias("medal"),
        "entry_count",
        "window_start",
        "window_end",
    )


# --- stored daily totals -------------------------------------------------------------


def current_stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily totals as of now: highest version per (day, code)."""
    stored = daily_totals(spark, folder)
    rec = F.struct("version", "sum_trade_volume", "sum_trade_amount", "trade_count", "written_at")
    return stored.groupBy("day", "code").agg(F.max(rec).alias("_r")).select("day", "code", "_r.*")


def totals_reconciliation(spark: SparkSession, folder: str, rel_tol: float = 1e-9) -> DataFrame:
    """Market-days where stored and recomputed daily totals differ, or a side is missing."""
    stored = current_stored_totals(spark, folder).select(
        "day",
        "code",
        F.col("sum_trade_volume").alias("stored_volume"),
        F.col("sum_trade_amount").alias("stored_amount"),
        F.col("trade_count").alias("stored_count"),
        F.lit(True).alias("_s"),
    )
    computed = daily_trade_totals(spark, folder).select(
        "day",
        "code",
        F.col("sum_trade_volume").alias("computed_volume"),
        F.col("sum_trade_amount").alias("computed_amount"),
        F.col("trade_count").alias("computed_count"),
        F.lit(True).alias("_c"),
    )
    both = stored.join(computed, on=["day", "code"], how="full_outer")

    def differs(a: str, b: str):
        x, y = F.col(a), F.col(b)
        return F.abs(x - y) > F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y))

    bad = (
        F.col("_s").isNull()
        | F.col("_c").isNull()
        | (F.col("stored_count") != F.col("computed_count"))
        | differs("stored_volume", "computed_volume")
        | differs("stored_amount", "computed_amount")
    )
    return both.where(bad).select(
        "day",
        "code",
        "stored_volume",
        "computed_volume",
        "stored_amount",
        "computed_amount",
        "stored_count",
        "computed_count",
        (F.col("computed_count") - F.col("stored_count")).alias("count_diff"),
    )


def late_volume_correction(spark: SparkSession, folder: str) -> DataFrame:
    """New stored versions: current totals plus the trades dropped from every window."""
    late = plan.late_kept_trades(trade_records(spark, folder), DEFAULT).where(F.col("fully_late"))
    return corrected_totals(current_stored_totals(spark, folder), late)


def corrected_totals(current: DataFrame, late: DataFrame) -> DataFrame:
    """Per (day, code) of late trades: stored values (zeros without) plus late sums, version + 1."""
    late_sums = day_totals(late)
    cur = current.select(
        "day",
        "code",
        F.col("version").alias("_v"),
        F.col("sum_trade_volume").alias("_vol"),
        F.col("sum_trade_amount").alias("_amt"),
        F.col("trade_count").alias("_cnt"),
    )
    j = late_sums.join(cur, on=["day", "code"], how="left")
    return j.select(
        "day",
        "code",
        (F.coalesce(F.col("_v"), F.lit(0)) + F.lit(1)).cast("int").alias("version"),
        (F.coalesce(F.col("_vol"), F.lit(0.0)) + F.col("sum_trade_volume")).alias("sum_trade_volume"),
        (F.coalesce(F.col("_amt"), F.lit(0.0)) + F.col("sum_trade_amount")).alias("sum_trade_amount"),
        (F.coalesce(F.col("_cnt"), F.lit(0)) + F.col("trade_count")).cast("bigint").alias("trade_count"),
    )

