"""Batch plans over the raw trade records: decode -> watermark -> dedup -> windows -> ranking.

Every function takes DataFrames (raw records or intermediate results) and
returns a DataFrame; nothing is collected to the driver.  The same
functions serve backfills over an archived feed and, per micro-batch, the
streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.decode import TRADE_COLUMNS, decode
from tickflow.operators.dedup import first_arrivals, ttl_dedup, ttl_dedup_flags
from tickflow.operators.eventtime import (
    closed_by,
    distinct_records,
    explode_windows,
    open_windows,
    with_watermark,
)
from tickflow.operators.ranking import nest_entries, rank_by_metric
from tickflow.operators.totals import (
    TOTAL_COLUMNS,
    rollup_panes,
    window_totals,
    with_metric,
)
from tickflow.params import JobParams, materialize

RANKING_COLUMNS = (
    "window_start",
    "window_end",
    "position",
    "rank",
    "code",
    "sum_trade_volume",
    "sum_trade_amount",
    "metric",
    "trade_count",
)

ENTRY_FIELDS = ("rank", "code", "sum_trade_volume", "sum_trade_amount", "metric", "trade_count", "window_end")


def records_once(records: DataFrame) -> DataFrame:
    """Raw records with whole-row repeats (same partition and offset) removed."""
    return distinct_records(records)


def decoded_trades(records: DataFrame) -> DataFrame:
    """Accepted records as typed trades, one row per record."""
    return distinct_records(decode(records))


def watermarked_trades(records: DataFrame, params: JobParams) -> DataFrame:
    """Decoded trades, one per record, with the watermark met at arrival.

    Materialized once: every later step (dedup, windows, the final watermark)
    reads this copy instead of decoding the feed again.
    """
    decoded = materialize(decoded_trades(records))
    return materialize(with_watermark(decoded, params.delay_ms))


def kept_trades(records: DataFrame, params: JobParams) -> DataFrame:
    """Trades kept by the retention dedup, each with its arrival watermark.

    The watermark is computed over all decoded records (copies included), then
    carried through the dedup.
    """
    return ttl_dedup(watermarked_trades(records, params), params.ttl_ms)


def retained_trades(records: DataFrame, params: JobParams) -> DataFrame:
    """``kept_trades`` without the watermark, for totals in which late trades count."""
    return ttl_dedup(decoded_trades(records), params.ttl_ms)


def first_copies(records: DataFrame) -> DataFrame:
    return first_arrivals(decoded_trades(records))


def dedup_flags(records: DataFrame, params: JobParams) -> DataFrame:
    return ttl_dedup_flags(decoded_trades(records), params.ttl_ms)


def trade_windows(kept: DataFrame, params: JobParams) -> DataFrame:
    """(trade, window) rows for every window of each kept trade, with ``open`` flag."""
    k = open_windows(F.col("trade_timestamp"), F.col("watermark_ms"), params)
    d = kept.withColumn("_open_count", k)
    w = explode_windows(d, "trade_timestamp", params)
    # windows are generated latest end first; window j is open when j < open count
    j = (F.col("window_start") - (F.col("trade_timestamp") - F.pmod("trade_timestamp", F.lit(params.slide_ms)))) / F.lit(
        -params.slide_ms
    )
    return w.withColumn("open", j < F.col("_open_count")).drop("_open_count")


def late_kept_trades(records: DataFrame, params: JobParams) -> DataFrame:
    """Kept trades that missed at least one window, with missed_windows and fully_late."""
    kept = kept_trades(records, params)
    n = params.windows_per_trade
    k = open_windows(F.col("trade_timestamp"), F.col("watermark_ms"), params)
    return (
        kept.withColumn("missed_windows", (F.lit(n) - k).cast("int"))
        .where(F.col("missed_windows") > 0)
        .withColumn("fully_late", F.col("missed_windows") == F.lit(n))
        .select(*TRADE_COLUMNS, "missed_windows", "fully_late")
    )


def flow_totals(records: DataFrame, params: JobParams) -> DataFrame:
    """Per (window, code) totals of counted trades, with metric; all windows."""
    return with_metric(window_totals(kept_trades(records, params), params))


def aligned_ranking(records: DataFrame, params: JobParams, closed_only: bool = True) -> DataFrame:
    """Ranking per window, one row per market, rank <= top_n (ties kept).

    With ``closed_only``, only windows the final watermark has closed.
    """
    return rank_watermarked(watermarked_trades(records, params), params, closed_only)


def rank_watermarked(trades: DataFrame, params: JobParams, closed_only: bool = True) -> DataFrame:
    """``aligned_ranking`` of decoded trades that carry their watermark."""
    totals = with_metric(window_totals(ttl_dedup(trades, params.ttl_ms), params))
    if closed_only:
        totals = totals.where(closed_by(F.col("window_end"), trades, params))
    ranked = rank_by_metric(totals, ["window_start"], ("code",), "metric", params.epsilon, params.top_n)
    return ranked.select(*RANKING_COLUMNS)


def rank_flat(totals: DataFrame, params: JobParams) -> DataFrame:
    """Rank per-window totals (with metric) and keep rank <= top_n: RANKING_COLUMNS."""
    ranked = rank_by_metric(totals, ["window_start"], ("code",), "metric", params.epsilon, params.top_n)
    return ranked.select(*RANKING_COLUMNS)


def nested_rankings(flat: DataFrame) -> DataFrame:
    """One row per window: window_start, window_end, entries in position order."""
    return nest_entries(flat, ["window_start", "window_end"], ENTRY_FIELDS)


def ranking_json(nested: DataFrame) -> DataFrame:
    """window_start, window_end and the ranking as the dashboard's JSON document."""
    entries = F.transform(
        F.col("entries"),
        lambda e: F.struct(
            e["rank"].alias("rank"),
            e["code"].alias("code"),
            e["sum_trade_volume"].alias("volume"),
            e["sum_trade_amount"].alias("amount"),
            e["metric"].alias("metric"),
            e["trade_count"].alias("count"),
            e["window_end"].alias("windowEnd"),
        ),
    )
    doc = F.struct(
        F.col("window_start").alias("windowStart"), F.col("window_end").alias("windowEnd"), entries.alias("entries")
    )
    return nested.select("window_start", "window_end", F.to_json(doc).alias("json"))


def topic_records(nested: DataFrame) -> DataFrame:
    """Keyed topic records: key = window end as decimal text, value = JSON document."""
    return ranking_json(nested).select(F.col("window_end").cast("string").alias("key"), F.col("json").alias("value"))


def rendered_entries(flat: DataFrame, group: str = "window_start") -> DataFrame:
    """Per ranking: entries with their numbers as text, in position order, and their count."""
    from tickflow.functions.render import double_text

    texts = flat.select(
        group,
        "window_end",
        "position",
        "rank",
        "code",
        double_text("sum_trade_volume").alias("volume_text"),
        double_text("sum_trade_amount").alias("amount_text"),
        double_text("metric").alias("metric_text"),
        "trade_count",
    )
    rec = F.struct(
        F.col("position").alias("_pos"),
        "rank",
        "code",
        "volume_text",
        "amount_text",
        "metric_text",
        "trade_count",
        "window_end",
    )
    return texts.groupBy(group, "window_end").agg(
        F.array_sort(F.collect_list(rec)).alias("entries"), F.count(F.lit(1)).cast("int").alias("n")
    )


def ranking_lines(flat: DataFrame) -> DataFrame:
    """Each aligned ranking as its one-line text record: window_start, line."""
    from tickflow.functions.render import ranking_line

    nested = rendered_entries(flat)
    return nested.select(
        "window_start", ranking_line(F.col("window_start"), F.col("window_end"), F.col("entries")).alias("line")
    )


def rewindowed_lines(ranked: DataFrame) -> DataFrame:
    """Twice-windowed rankings as text lines: window_start, window_end, entries, line."""
    from tickflow.functions.render import ranking_line

    nested = rendered_entries(ranked.withColumnRenamed("outer_start", "window_start"))
    return nested.select(
        "window_start",
        "window_end",
        F.col("n").alias("entries"),
        ranking_line(F.col("window_start"), F.col("window_end"), F.col("entries")).alias("line"),
    )


def rewindow(inner: DataFrame, params: JobParams) -> DataFrame:
    """Put inner window totals into outer sliding windows without merging them.

    An inner row is stamped ``inner_end - 1`` and joins every outer window that
    holds the stamp: outer windows ending inner_end .. inner_end + size - slide.
    """
    d = inner.withColumnRenamed("window_start", "inner_start").withColumnRenamed("window_end", "inner_end")
    d = d.withColumn("_stamp", F.col("inner_end") - F.lit(1))
    out = explode_windows(d, "_stamp", params)
    return out.withColumnRenamed("window_start", "outer_start").withColumnRenamed("window_end", "outer_end").select(
        "outer_start", "outer_end", "inner_start", "inner_end", "code", *TOTAL_COLUMNS
    )


def closed_inner_totals(trades: DataFrame, params: JobParams) -> DataFrame:
    """Window totals of watermarked ``trades`` for windows the final watermark closed."""
    totals = window_totals(ttl_dedup(trades, params.ttl_ms), params)
    return totals.where(closed_by(F.col("window_end"), trades, params))


def rank_rewindowed(outer: DataFrame, params: JobParams) -> DataFrame:
    """Rank each outer window's inner rows: metric desc, code, inner_end; rank <= top_n."""
    d = with_metric(outer)
    ranked = rank_by_metric(d, ["outer_start"], ("code", "inner_end"), "metric", params.epsilon, params.top_n)
    return ranked.select(
        "outer_start",
        F.col("outer_end").alias("window_end"),
        "inner_end",
        "code",
        "position",
        "rank",
        *("sum_trade_volume", "sum_trade_amount", "metric", "trade_count"),
    )


def rewindowed_ranking(records: DataFrame, params: JobParams, closed_only: bool = True) -> DataFrame:
    """The twice-windowed ranking: rows per (outer window, inner window, code)."""
    return rewindowed_from(watermarked_trades(records, params), params, closed_only)


def rewindowed_from(trades: DataFrame, params: JobParams, closed_only: bool = True) -> DataFrame:
    """``rewindowed_ranking`` of decoded trades that carry their watermark."""
    if closed_only:
        inner = closed_inner_totals(trades, params)
    else:
        inner = window_totals(ttl_dedup(trades, params.ttl_ms), params)
    ranked = rank_rewindowed(rewindow(inner, params), params)
    if closed_only:
        ranked = ranked.where(closed_by(F.col("window_end"), trades, params))
    return ranked


def pane_totals(records: DataFrame, params: JobParams) -> DataFrame:
    """Sliding totals of all kept trades built from one-minute panes (no lateness rule)."""
    from tickflow.operators.totals import minute_partials

    minutes = minute_partials(retained_trades(records, params), params.slide_ms)
    return rollup_panes(minutes.withColumnRenamed("minute_start", "pane_start"), params)
