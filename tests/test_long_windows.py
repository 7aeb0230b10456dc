"""Long sliding windows against the plain rollup, which copies panes into windows."""

from __future__ import annotations

import math
import os
import random

import pytest

from tickflow.operators.long_windows import long_window_totals
from tickflow.operators.totals import minute_partials, rollup_panes
from tickflow.params import JobParams
from tickflow.plans import reports
from tickflow.plans import trades as plan
from tickflow.sources.tables import trade_records

MINUTE = 60_000
TRADES = "code string, trade_price double, trade_volume double, trade_timestamp bigint, ask_bid string"


def panes(trades):
    return minute_partials(trades).withColumnRenamed("minute_start", "pane_start")


def by_window(df):
    rows = df.collect()
    found = {(r.window_start, r.window_end, r.code): r[3:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("windows", [1, 2, 5, 60])
def test_equals_the_plain_rollup(spark, windows):
    rng = random.Random(windows)
    rows = [
        (rng.choice(["A", "B", None]), 1.0, rng.choice([0.1, 3e-9, 7.25, 1e15]), rng.randrange(-200, 200) * MINUTE + 5, "BID")
        for _ in range(150)
    ]
    rows += [("EDGE", 1.0, 1.0, t, "ASK") for t in (2**63 - 1, 2**63 - 1 - 3 * MINUTE, -(2**63) + 3 * MINUTE)]
    trades = spark.createDataFrame(rows, TRADES)
    params = JobParams(size_ms=windows * MINUTE)
    got, want = by_window(long_window_totals(panes(trades), params)), by_window(rollup_panes(panes(trades), params))
    assert set(got) == set(want)
    for k in want:
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[k], want[k])), k


def test_large_values_leave_no_trace_in_later_windows(spark):
    rows = [("A", 1.0, 1e300, 0, "BID"), ("A", 1.0, 0.1, 3 * MINUTE, "BID"), ("A", 1.0, 9e18, 90 * MINUTE, "BID")]
    got = by_window(long_window_totals(panes(spark.createDataFrame(rows, TRADES)), JobParams(size_ms=60 * MINUTE)))
    assert got[MINUTE, 61 * MINUTE, "A"] == (0.1, 0.1, 1)
    assert got[0, 60 * MINUTE, "A"] == (1e300, 1e300, 2)


def test_no_panes(spark):
    assert long_window_totals(panes(spark.createDataFrame([], TRADES)), JobParams()).count() == 0


def test_last_day_of_each_minute(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    params = reports.LAST_DAY
    trades = plan.decoded_trades(trade_records(spark, folder))
    kept = plan.retained_trades(trade_records(spark, folder), params)
    closed = trades.agg({"trade_timestamp": "max"}).first()[0] - params.delay_ms
    want = rollup_panes(panes(kept), params)
    assert by_window(reports.rolling_day_totals(spark, folder)) == by_window(want.where(f"window_end <= {closed}"))
