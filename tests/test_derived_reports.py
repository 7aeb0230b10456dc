"""Reports built on deduplicated trades against plain-Python versions, on a whole table with odd rows."""

from __future__ import annotations

import datetime
import math
import os
from collections import defaultdict

import brute
import pytest

from tickflow.params import JobParams
from tickflow.plans import monitoring, reports, runs, streams

P = JobParams()
MINUTE = 60_000


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    trades, rejects = brute.read_feed(spark, folder)
    return folder, trades, rejects, brute.watermarks(trades, P.delay_ms), brute.ttl_dedup(trades, P.ttl_ms)


def key(t):
    return t["msg_partition"], t["msg_offset"]


def totals(kept, group):
    out = defaultdict(lambda: [0.0, 0.0, 0])
    for t in kept:
        amount = t["trade_price"] * t["trade_volume"]
        acc = out[group(t), t["code"]]
        acc[0] += t["trade_volume"]
        acc[1] += amount if t["ask_bid"] == "BID" else -amount
        acc[2] += 1
    return out


def assert_totals(rows, column, want):
    got = {(r[column], r.code): (r.sum_trade_volume, r.sum_trade_amount, r.trade_count) for r in rows.collect()}
    assert set(got) == set(want)
    for k, values in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(got[k], values)), k


def utc_date(ms):
    return datetime.datetime.fromtimestamp(ms / 1000, datetime.timezone.utc).date()


def test_minute_and_day_totals(spark, feed):
    folder, _, _, _, kept = feed
    minutes = totals(kept, lambda t: t["trade_timestamp"] // MINUTE * MINUTE)
    assert_totals(reports.minute_trade_totals(spark, folder), "minute_start", minutes)
    assert_totals(reports.daily_trade_totals(spark, folder), "day", totals(kept, lambda t: utc_date(t["trade_timestamp"])))


def test_pane_rollup_counts_late_trades(spark, feed):
    folder, _, _, wm, kept = feed
    want = brute.window_totals(kept, wm, P.size_ms, P.slide_ms, lateness=False)
    assert_totals(reports.pane_rollup(spark, folder), "window_start", want)


def test_copies_removed(spark, feed):
    folder, trades, _, _, kept = feed
    kept_keys = {key(t) for t in kept}
    want, seen = defaultdict(lambda: [0, 0, 0]), set()
    for t in sorted(trades, key=brute.arrival_key):
        acc = want[utc_date(t["trade_timestamp"]), t["code"]]
        acc[0] += 1
        acc[1] += key(t) not in kept_keys
        trade = t["code"], t["sequential_id"]
        acc[2] += key(t) in kept_keys and trade in seen
        seen.add(trade)
    got = {(r.day, r.code): [r.trades, r.copies, r.readmitted] for r in reports.copies_removed(spark, folder).collect()}
    assert got == dict(want)


def test_fired_windows(spark, feed):
    folder, trades, _, wm, kept = feed
    closed = max(t["trade_timestamp"] for t in trades) - P.delay_ms
    want = defaultdict(lambda: [0, 0])
    for (start, _), (_, _, count) in brute.window_totals(kept, wm, P.size_ms, P.slide_ms).items():
        if start + P.size_ms <= closed:
            want[start][0] += 1
            want[start][1] += count
    assert {r.window_start: [r.codes, r.trade_count] for r in reports.fired_windows(spark, folder).collect()} == dict(want)


def test_late_trade_table(spark, feed):
    folder, _, _, wm, kept = feed
    want = {}
    for t in kept:
        ends = [t["trade_timestamp"] // MINUTE * MINUTE + P.size_ms - j * MINUTE for j in range(5)]
        missed = sum(wm[key(t)] is not None and end <= wm[key(t)] for end in ends)
        if missed:
            want[key(t)] = (missed, missed == 5)
    got = {(r.msg_partition, r.msg_offset): (r.missed_windows, r.fully_late) for r in runs.late_trade_table(spark, folder).collect()}
    assert got == want


def test_feed_health(spark, feed):
    folder, trades, rejects, _, kept = feed
    rows = {r.minute_start: r for r in monitoring.feed_health(spark, folder).collect()}
    assert sum(r.records for r in rows.values()) == len(trades) + len(rejects)
    assert sum(r.rejected for r in rows.values()) == len(rejects)
    assert sum(r.copies for r in rows.values()) == len(trades) - len(kept)
    late = runs.late_trade_table(spark, folder).collect()
    assert sum(r.late for r in rows.values()) == len(late)
    assert sum(r.lost for r in rows.values()) == sum(r.fully_late for r in late)
    arrived = defaultdict(list)
    for t in trades:
        arrived[t["arrival_ms"] // MINUTE * MINUTE].append(t)
    for minute, r in rows.items():
        lags = sorted(t["arrival_ms"] - t["trade_timestamp"] for t in arrived[minute])
        assert r.markets == len({t["code"] for t in arrived[minute]})
        assert r.lag_ms == (lags[(len(lags) - 1) // 2] if lags else None)


def test_rankings_by_the_clock(spark, feed):
    """Each minute ranks what had arrived by then, whatever the watermark says."""
    folder, trades, _, _, kept = feed
    end = max(t["arrival_ms"] for t in trades)
    want = defaultdict(lambda: [0.0, 0.0, 0])
    for t in kept:
        first = t["trade_timestamp"] // MINUTE * MINUTE + MINUTE
        for due in range(first, first + P.size_ms, MINUTE):
            if t["arrival_ms"] < due <= end and due - P.size_ms <= t["trade_timestamp"]:
                amount = t["trade_price"] * t["trade_volume"]
                acc = want[due - P.size_ms, t["code"]]
                acc[0] += t["trade_volume"]
                acc[1] += amount if t["ask_bid"] == "BID" else -amount
                acc[2] += 1
    ranks = brute.rank_windows([(w, code, v[0] * v[1]) for (w, code), v in want.items()], top_n=P.top_n)
    rows = streams.stream_scheduled_ranking(spark, folder).collect()
    got = {(r.window_start, r.code): r for r in rows}
    assert len(got) == len(rows) and set(got) == set(ranks)
    for k, r in got.items():
        assert r.trade_count == want[k][2] and math.isclose(r.sum_trade_volume, want[k][0], rel_tol=1e-9)
    # Positions may differ only where metrics tie within rounding of the sums.
    assert sum((r.position, r.rank) != ranks[k] for k, r in got.items()) <= max(1, len(got) // 1000)
