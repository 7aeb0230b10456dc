"""Signed money flow and per-market totals over panes and sliding windows.

A trade's signed amount is +price*volume when ``ask_bid`` is exactly "BID" and
-price*volume for anything else.  Totals are volume (unsigned), signed amount
and trade count.

Partial sums have two parts.  Values between 1e-6 and 1e12 are summed exactly as
DECIMAL(38,18), so usual totals do not depend on the order of summation:
partitioning, pane merges and micro-batching all give the same bits.  Values
outside that range, which a decimal would round or refuse, are summed as doubles.
The parts are added once at the end.  A plain sum of doubles runs beside them and is the
result where the exact part outgrows its 20 digits before the point.

Sliding windows share their one-minute panes, so totals are first summed per
(code, pane, open-window count) -- a partial aggregation that shrinks the feed
to a few rows per market and minute before any window is formed -- and only
those pane rows are expanded into the ``size / slide`` windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.operators.eventtime import explode_windows_checked, open_windows, pane_start
from tickflow.params import JobParams

TOTAL_COLUMNS = ("sum_trade_volume", "sum_trade_amount", "trade_count")
SUM_COLUMNS = ("sum_trade_volume", "sum_trade_amount")
EXACT = "decimal(38,18)"


PARTIAL = f"struct<exact:{EXACT},rest:double,plain:double>"


def exact_sum(value: Column) -> Column:
    """Partial sum of doubles of any size (convert with ``as_double``)."""
    size = F.abs(value)
    usual = (value == 0) | ((size >= 1e-6) & (size < 1e12))
    return F.struct(
        F.try_sum(F.when(usual, value.cast(EXACT)).otherwise(F.lit(0).cast(EXACT))).alias("exact"),
        F.sum(F.when(usual, F.lit(0.0)).otherwise(value)).alias("rest"),
        F.sum(value).alias("plain"),
    )


def merged_sum(partial: str) -> Column:
    """Sum of partial sums."""
    exact = F.col(f"{partial}.exact")
    return F.struct(
        # A part that has outgrown its digits is null, and so is the sum of it and others.
        F.when(F.count_if(exact.isNull()) == 0, F.try_sum(exact)).try_cast(EXACT).alias("exact"),
        F.sum(f"{partial}.rest").alias("rest"),
        F.sum(f"{partial}.plain").alias("plain"),
    )


def as_double(df: DataFrame, cols=SUM_COLUMNS) -> DataFrame:
    """Turn partial sums into doubles."""
    total = {
        c: F.coalesce(F.col(f"{c}.exact").cast("double") + F.col(f"{c}.rest"), F.col(f"{c}.plain")).alias(c) for c in cols
    }
    return df.select(*[total.get(c, F.col(c)) for c in df.columns])


def is_buy(ask_bid: Column | str = "ask_bid") -> Column:
    c = F.col(ask_bid) if isinstance(ask_bid, str) else ask_bid
    return F.coalesce(c == F.lit("BID"), F.lit(False))


def signed_amount(price: str = "trade_price", volume: str = "trade_volume", side: str = "ask_bid") -> Column:
    """+price*volume for a buy (exactly "BID"), -price*volume otherwise."""
    amount = F.col(price) * F.col(volume)
    return F.when(is_buy(side), amount).otherwise(-amount)


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, whatever the session zone; null some 1,900 years from 1970."""
    day = F.floor(epoch_ms / F.lit(86_400_000))
    return F.when(F.abs(day) < 700_000, F.date_from_unix_date(day.cast("int")))


def total_aggs() -> list[Column]:
    """Exact partial totals of trades (turned into numbers by ``as_double``)."""
    return [
        exact_sum(F.col("trade_volume")).alias("sum_trade_volume"),
        exact_sum(signed_amount()).alias("sum_trade_amount"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def merge_aggs(prefix: str = "") -> list[Column]:
    """Field-by-field sums of partial totals."""
    return [
        merged_sum(f"{prefix}sum_trade_volume").alias("sum_trade_volume"),
        merged_sum(f"{prefix}sum_trade_amount").alias("sum_trade_amount"),
        F.sum(f"{prefix}trade_count").cast("bigint").alias("trade_count"),
    ]


def with_metric(totals: DataFrame) -> DataFrame:
    """metric = sum_trade_volume * sum_trade_amount (a product of sums, sign kept)."""
    return totals.withColumn("metric", F.col("sum_trade_volume") * F.col("sum_trade_amount"))


def window_totals(kept: DataFrame, params: JobParams, watermark_col: str | None = "watermark_ms") -> DataFrame:
    """Per (window, code) totals of the trades counted in each window.

    ``kept`` holds deduplicated trades; with ``watermark_col`` a trade counts
    only in the windows still open at its arrival, without it in all of them.
    """
    if watermark_col is None:
        k = F.lit(params.windows_per_trade)
    else:
        k = open_windows(F.col("trade_timestamp"), F.col(watermark_col), params)
    panes = (
        kept.withColumn("_pane", pane_start(F.col("trade_timestamp"), params.slide_ms))
        .withColumn("_open", k)
        .where(F.col("_open") > 0)
        .groupBy("code", "_pane", "_open")
        .agg(*total_aggs())
    )
    return rollup_panes(panes.withColumnRenamed("_pane", "pane_start"), params, "_open")


def rollup_panes(panes: DataFrame, params: JobParams, open_col: str | None = None) -> DataFrame:
    """Sum pane totals (pane_start, code, totals) into sliding windows.

    With ``open_col`` a pane row only reaches its first ``open_col`` windows.
    """
    if open_col is None:
        panes = panes.withColumn("_open_all", F.lit(params.windows_per_trade))
        open_col = "_open_all"
    windows = explode_windows_checked(panes, "pane_start", params, open_col)
    out = windows.groupBy("window_start", "window_end", "code").agg(*merge_aggs())
    return as_double(out.select("window_start", "window_end", "code", *TOTAL_COLUMNS))


def due_partials(kept: DataFrame, params: JobParams) -> DataFrame:
    """Partial totals of trades for rankings published by the arrival clock.

    A ranking published at T, a multiple of the slide, counts trades that arrived before T
    with an event time in [T - size, T).  Trades are summed per (code, first_due, last_due),
    the first and last such T; trades that arrive too late for any are left out.
    """
    ts = F.col("trade_timestamp")
    first = F.try_add(pane_start(F.greatest(ts, F.col("arrival_ms")), params.slide_ms), F.lit(params.slide_ms))
    last = pane_start(F.try_add(ts, F.lit(params.size_ms)), params.slide_ms)
    due = kept.withColumn("first_due", first).withColumn("last_due", last).where("first_due <= last_due")
    return due.groupBy("code", "first_due", "last_due").agg(*total_aggs())


def due_totals(partials: DataFrame, params: JobParams) -> DataFrame:
    """Per (publication time, code) totals from ``due_partials``."""
    times = F.sequence("first_due", "last_due", F.lit(params.slide_ms))
    due = partials.withColumn("window_end", F.explode(times)).groupBy("window_end", "code").agg(*merge_aggs())
    start = (F.col("window_end") - F.lit(params.size_ms)).alias("window_start")
    return as_double(due.select(start, "window_end", "code", *TOTAL_COLUMNS))


def minute_totals(kept: DataFrame, slide_ms: int = 60_000) -> DataFrame:
    """Per (minute, code) tumbling totals: minute_start, minute_end, code, totals."""
    return minute_partials(kept, slide_ms).transform(as_double)


def minute_partials(kept: DataFrame, slide_ms: int = 60_000) -> DataFrame:
    """``minute_totals`` with the sums still partial, for further merging."""
    return (
        kept.withColumn("minute_start", pane_start(F.col("trade_timestamp"), slide_ms))
        .groupBy("minute_start", "code")
        .agg(*total_aggs())
        .select(
            "minute_start",
            F.try_add("minute_start", F.lit(slide_ms)).alias("minute_end"),
            "code",
            *TOTAL_COLUMNS,
        )
    )


def buy_sell_window_totals(kept: DataFrame, params: JobParams, watermark_col: str | None = "watermark_ms") -> DataFrame:
    """Per (window, code): buy and sell volume, amount (both >= 0) and count.

    Counts the same (trade, window) pairs as ``window_totals``, so buy minus
    sell amount is the net signed amount and buy plus sell volume the volume.
    """
    buy = is_buy()
    amount = F.col("trade_price") * F.col("trade_volume")
    names = ["buy_volume", "sell_volume", "buy_amount", "sell_amount", "buy_count", "sell_count"]
    parts = [
        F.when(buy, F.col("trade_volume")).otherwise(0.0),
        F.when(~buy, F.col("trade_volume")).otherwise(0.0),
        F.when(buy, amount).otherwise(0.0),
        F.when(~buy, amount).otherwise(0.0),
        buy.cast("bigint"),
        (~buy).cast("bigint"),
    ]
    if watermark_col is None:
        k = F.lit(params.windows_per_trade)
    else:
        k = open_windows(F.col("trade_timestamp"), F.col(watermark_col), params)
    panes = (
        kept.withColumn("pane_start", pane_start(F.col("trade_timestamp"), params.slide_ms))
        .withColumn("_open", k)
        .where(F.col("_open") > 0)
        .groupBy("code", "pane_start", "_open")
        .agg(*[(exact_sum(p) if n.endswith(("volume", "amount")) else F.sum(p)).alias(n) for p, n in zip(parts, names)])
    )
    windows = explode_windows_checked(panes, "pane_start", params, "_open")
    out = windows.groupBy("window_start", "window_end", "code").agg(
        *[(merged_sum(n) if n.endswith(("volume", "amount")) else F.sum(n)).alias(n) for n in names]
    ).select("window_start", "window_end", "code", *names)
    return as_double(out, names[:4])


def day_totals(kept: DataFrame) -> DataFrame:
    """Per (UTC day of trade_timestamp, code) totals."""
    return (
        kept.withColumn("day", utc_day(F.col("trade_timestamp")))
        .groupBy("day", "code")
        .agg(*total_aggs())
        .select("day", "code", *TOTAL_COLUMNS)
        .transform(as_double)
    )
