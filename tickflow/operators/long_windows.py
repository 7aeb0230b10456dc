"""Totals over windows that are long against their slide, such as a day sliding by a minute.

Copying each pane into every window that holds it costs ``size / slide`` rows a pane.
Here a pane gives three rows, whatever the window.  Time is cut into blocks as long as a
window, so each window is the end of one block and the start of the next: its total is a
running sum from the one block's end plus a running sum from the other's start.  Nothing
is subtracted, so large and small values keep their digits.  A total holds until a pane
enters or leaves; the windows in between are only written out after the last shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.totals import SUM_COLUMNS, TOTAL_COLUMNS, as_double
from tickflow.params import JobParams

#: One digit less than the partial sums, so that two of them add up without rounding.
HALF = "decimal(37,18)"


def long_window_totals(panes: DataFrame, params: JobParams) -> DataFrame:
    """Sum pane totals (pane_start, code, partial totals) into sliding windows.

    Equals ``rollup_panes``: one row per market and window that holds a pane.  A task
    handles the panes of one market in one block.  Windows that reach beyond 64-bit
    times do not exist.
    """
    n = params.windows_per_trade
    pane = F.expr(f"pane_start div {params.slide_ms}")
    block = F.col("pane") - F.pmod("pane", F.lit(n))
    # Windows are numbered by their first pane.  ``since`` is the first window of a change.
    changes = panes.withColumn("pane", pane).select(
        "code",
        *TOTAL_COLUMNS,
        F.inline(
            F.array(
                _change(block, block, "opens"),
                _change(block, F.col("pane") + 1, "leaves"),
                _change(block - n, F.col("pane") - (n - 1), "enters"),
            )
        ),
    )
    group = Window.partitionBy("code", "block")
    entered = group.orderBy("since").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    staying = group.orderBy(F.desc("since")).rangeBetween(Window.unboundedPreceding, -1)
    count = F.coalesce(_sum("enters", "trade_count", entered), F.lit(0)) + F.coalesce(
        _sum("leaves", "trade_count", staying), F.lit(0)
    )
    steps = changes.select(
        "code",
        "since",
        F.lead("since").over(group.orderBy("since")).alias("next"),
        (F.col("block") + n).alias("block_end"),
        *[_both(c, entered, staying).alias(c) for c in SUM_COLUMNS],
        count.alias("trade_count"),
    ).withColumn("until", F.coalesce("next", "block_end"))
    steps = as_double(steps.where("since < until and trade_count > 0"))
    windows = steps.withColumn("first", F.explode(F.sequence("since", F.col("until") - 1)))
    start = F.try_multiply("first", F.lit(params.slide_ms))
    windows = windows.withColumn("window_start", start).withColumn("window_end", F.try_add(start, F.lit(params.size_ms)))
    return windows.where("window_end is not null").select("window_start", "window_end", "code", *TOTAL_COLUMNS)


def _change(block: Column, since: Column, role: str) -> Column:
    return F.struct(block.alias("block"), since.alias("since"), F.lit(role).alias("role"))


def _sum(role: str, column: str, window, kind=F.sum) -> Column:
    return kind(F.when(F.col("role") == role, F.col(column))).over(window)


def _both(column: str, entered, staying) -> Column:
    """Partial sum of the panes that have entered and those that have yet to leave."""
    new, old = _partial("enters", column, entered), _partial("leaves", column, staying)
    return F.struct(
        F.try_add(new[0], old[0]).alias("exact"), (new[1] + old[1]).alias("rest"), (new[2] + old[2]).alias("plain")
    )


def _partial(role: str, column: str, window) -> tuple[Column, Column, Column]:
    """Exact, remaining and plain sums of the panes with a role; zero if there are none."""
    exact, rest, plain = (f"{column}.{part}" for part in ("exact", "rest", "plain"))
    rows = _sum(role, rest, window, F.count)
    # A pane whose exact part has outgrown its digits leaves the sum without one.
    whole = F.when(_sum(role, exact, window, F.count) == rows, _sum(role, exact, window, F.try_sum)).try_cast(HALF)
    return (
        F.when(rows == 0, F.lit(0).cast(HALF)).otherwise(whole),
        F.coalesce(_sum(role, rest, window), F.lit(0.0)),
        F.coalesce(_sum(role, plain, window), F.lit(0.0)),
    )
