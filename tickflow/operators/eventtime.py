"""Event time: watermark replay, sliding windows and lateness.

The live job's watermark trails the greatest event time seen by a fixed delay.
Replayed over an archived feed, the watermark a trade met is the greatest
``trade_timestamp`` among records that arrived strictly before it, minus the
delay.  A sliding window [start, end) is closed for a trade when that watermark
is at or past ``end``; allowed lateness is zero, so a late trade still counts in
the windows that were open when it arrived.

Windows are epoch aligned: starts are multiples of the slide, and a trade at t
lies in the ``size / slide`` windows with start <= t < end.  For a trade in the
pane starting at ``b = t - t mod slide`` the windows are ``[b - j*slide,
b - j*slide + size)`` for j = 0 .. n-1.  The window with j = 0 ends last, so the
windows still open at arrival are always j = 0 .. k-1 for some k; ``open_windows``
gives that k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.operators.prefix import running_max
from tickflow.params import JobParams

ARRIVAL_TIES = ("msg_partition", "msg_offset")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per topic record (msg_partition, msg_offset); whole-row repeats removed."""
    return df.dropDuplicates(["msg_partition", "msg_offset"])


def behind(ts: Column, delay_ms: int) -> Column:
    """``ts`` minus a delay; a time too near the least 64-bit value stays as it is."""
    return F.coalesce(F.try_subtract(ts, F.lit(delay_ms)), ts)


def with_watermark(trades: DataFrame, delay_ms: int, col: str = "watermark_ms") -> DataFrame:
    """Add the watermark in force when each record arrived.

    Greatest trade_timestamp among records strictly earlier in arrival order
    (arrival_ms, msg_partition, msg_offset), minus ``delay_ms``; null for the
    first record.  Copies count toward the maximum.
    """
    out = running_max(trades, "arrival_ms", ARRIVAL_TIES, F.col("trade_timestamp"), "_max_before")
    return out.withColumn(col, behind(F.col("_max_before"), delay_ms)).drop("_max_before")


def pane_start(ts: Column, slide_ms: int) -> Column:
    return F.coalesce(F.try_subtract(ts, F.pmod(ts, F.lit(slide_ms))), ts)


def open_windows(ts: Column, watermark: Column, params: JobParams) -> Column:
    """How many of a trade's windows were still open at its arrival (0 .. n).

    Window j (ending ``b - j*slide + size``) is open when watermark < its end.
    """
    n = params.windows_per_trade
    b = pane_start(ts, params.slide_ms)
    # open iff j*slide < b + size - watermark; count of such j in [0, n)
    far = F.when(b > watermark, F.lit(n * params.slide_ms)).otherwise(F.lit(0))
    room = F.coalesce(F.try_subtract(F.try_add(b, F.lit(params.size_ms)), watermark), far)
    k = F.when(room <= 0, F.lit(0)).otherwise(
        F.floor((room - F.lit(1)) / F.lit(params.slide_ms)) + F.lit(1)
    )
    return F.when(watermark.isNull(), F.lit(n)).otherwise(F.least(F.lit(n), k)).cast("int")


def explode_windows(df: DataFrame, ts_col: str, params: JobParams, count: Column | None = None) -> DataFrame:
    """One row per (row, window): adds window_start and window_end.

    ``count`` limits each row to its first windows j = 0 .. count-1 (latest end
    first); by default all ``size / slide`` windows.
    """
    n = F.lit(params.windows_per_trade) if count is None else count
    b = pane_start(F.col(ts_col), params.slide_ms)
    d = df.withColumn("_j", F.explode(F.sequence(F.lit(0), n - F.lit(1))))
    d = d.where((F.col("_j") >= 0) & (F.col("_j") < n))
    start = F.try_subtract(b, F.col("_j") * F.lit(params.slide_ms))
    end = F.try_add(start, F.lit(params.size_ms))
    # Windows that reach beyond 64-bit times do not exist.
    return d.withColumn("window_start", start).withColumn("window_end", end).where("window_end is not null").drop("_j")


def explode_windows_checked(df: DataFrame, ts_col: str, params: JobParams, count_col: str) -> DataFrame:
    """``explode_windows`` for rows with a count column; rows with count 0 give none."""
    kept = df.where(F.col(count_col) > 0)
    return explode_windows(kept, ts_col, params, F.col(count_col))


def max_event_time(trades: DataFrame) -> Column:
    """Greatest trade_timestamp over ``trades`` as a scalar subquery column."""
    return trades.select(F.max("trade_timestamp")).scalar()


def closed_by(end_col: Column, trades: DataFrame, params: JobParams) -> Column:
    """True for windows the final watermark has closed: end <= M - delay.

    M is the greatest decoded trade_timestamp; windows still open at the end of
    input never fire without newer data.
    """
    return end_col <= behind(max_event_time(trades), params.delay_ms)
