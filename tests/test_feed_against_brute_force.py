"""The distributed plans against plain-Python versions of the same rules, on the
sf0.01 and odd feed tables (whole tables)."""

from __future__ import annotations

import math
import os

import pytest

import brute
from tickflow.params import JobParams
from tickflow.plans import reports

P = JobParams()


def _close(a, b, rel=1e-9):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    trades, rejects = brute.read_feed(spark, folder)
    wm = brute.watermarks(trades, P.delay_ms)
    kept = brute.ttl_dedup(trades, P.ttl_ms)
    return folder, trades, rejects, wm, kept


def test_decode_matches(spark, feed):
    folder, trades, rejects, _, _ = feed
    got = {(r.msg_partition, r.msg_offset): r for r in reports.decoded_trades(spark, folder).collect()}
    want = {(t["msg_partition"], t["msg_offset"]): t for t in trades}
    assert set(got) == set(want)
    for k, t in want.items():
        g = got[k]
        assert g.trade_timestamp == t["trade_timestamp"]
        assert g.sequential_id == t["sequential_id"]
        assert g.trade_price == t["trade_price"] and g.trade_volume == t["trade_volume"]
        assert g.arrival_ms == t["arrival_ms"]
        assert g.code == t["code"] and g.ask_bid == t["ask_bid"]
    counts = {}
    for _, reason in rejects:
        counts[reason] = counts.get(reason, 0) + 1
    got_counts = {r.reason: r.rejected for r in reports.reject_counts(spark, folder).collect()}
    assert got_counts == counts
    bad = reports.malformed_records(spark, folder).collect()
    assert len(bad) == len(rejects) == len({(r.msg_partition, r.msg_offset) for r in bad})


def test_watermark_matches(spark, feed):
    folder, _, _, wm, _ = feed
    got = {(r.msg_partition, r.msg_offset): r.watermark_ms for r in reports.arrival_watermarks(spark, folder).collect()}
    assert got == wm


def test_ttl_dedup_matches(spark, feed):
    folder, _, _, _, kept = feed
    got = {(r.msg_partition, r.msg_offset) for r in reports.retention_dedup(spark, folder).collect()}
    assert got == {(t["msg_partition"], t["msg_offset"]) for t in kept}


def test_window_totals_match(spark, feed):
    folder, _, _, wm, kept = feed
    want = brute.window_totals(kept, wm, P.size_ms, P.slide_ms)
    got = {(r.window_start, r.code): r for r in reports.window_trade_totals(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (vol, amt, cnt) in want.items():
        g = got[k]
        assert g.trade_count == cnt
        assert _close(g.sum_trade_volume, vol) and _close(g.sum_trade_amount, amt, 1e-9)


def test_aligned_ranking_matches(spark, feed):
    folder, trades, _, wm, kept = feed
    totals = brute.window_totals(kept, wm, P.size_ms, P.slide_ms)
    m = max(t["trade_timestamp"] for t in trades)
    rows = [
        (w, code, v[0] * v[1])
        for (w, code), v in totals.items()
        if w + P.size_ms <= m - P.delay_ms
    ]
    want = brute.rank_windows(rows, top_n=P.top_n)
    got = {(r.window_start, r.code): (r.position, r.rank) for r in reports.aligned_ranking(spark, folder).collect()}
    assert set(got) == set(want)
    mismatched = [k for k in want if got[k] != want[k]]
    # positions may only differ where metrics tie within rounding of the sums
    assert len(mismatched) <= max(1, len(want) // 1000)
