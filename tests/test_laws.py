"""Laws the reports must satisfy, checked on the whole sf0.001 feed, plus a hot key."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tickflow.operators.dedup import ttl_dedup
from tickflow.operators.totals import window_totals
from tickflow.params import JobParams
from tickflow.plans import reports
from tickflow.plans import trades as plan
from tickflow.sources.tables import trade_records

P = JobParams()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _by_key(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_pane_rollup_equals_direct_windows(spark, folder):
    kept = plan.kept_trades(trade_records(spark, folder), P)
    direct = _by_key(window_totals(kept, P, watermark_col=None), ["window_start", "code"])
    panes = _by_key(reports.pane_rollup(spark, folder), ["window_start", "code"])
    assert direct == panes


def test_merged_partials_equal_window_totals(spark, folder):
    merged = _by_key(reports.merged_partial_totals(spark, folder), ["window_start", "code"])
    whole = _by_key(reports.window_trade_totals(spark, folder), ["window_start", "code"])
    assert merged == whole


def test_buy_sell_add_up_to_net(spark, folder):
    split = _by_key(reports.buy_sell_totals(spark, folder), ["window_start", "code"])
    net = _by_key(reports.window_trade_totals(spark, folder), ["window_start", "code"])
    assert set(split) == set(net)
    for k, s in split.items():
        n = net[k]
        assert math.isclose(s["buy_amount"] - s["sell_amount"], n["sum_trade_amount"], rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(s["buy_volume"] + s["sell_volume"], n["sum_trade_volume"], rel_tol=1e-9, abs_tol=1e-9)
        assert s["buy_count"] + s["sell_count"] == n["trade_count"]


def test_late_and_open_pairs_cover_every_window_once(spark, folder):
    kept = plan.kept_trades(trade_records(spark, folder), P).count()
    open_pairs = reports.open_trade_windows(spark, folder).count()
    missed = reports.late_trades(spark, folder).agg(F.sum("missed_windows")).first()[0] or 0
    assert open_pairs + missed == kept * P.windows_per_trade


def test_watermark_never_decreases(spark, folder):
    rows = reports.arrival_watermarks(spark, folder).join(
        plan.decoded_trades(trade_records(spark, folder)).select("msg_partition", "msg_offset", "arrival_ms"),
        ["msg_partition", "msg_offset"],
    ).collect()
    marks = [r.watermark_ms for r in sorted(rows, key=lambda r: (r.arrival_ms, r.msg_partition, r.msg_offset))]
    seen = [m for m in marks if m is not None]
    assert seen == sorted(seen)


def test_delay_sweep_is_monotone(spark, folder):
    rows = sorted(reports.watermark_delay_sweep(spark, folder).collect(), key=lambda r: r.delay_ms)
    for a, b in zip(rows, rows[1:]):
        assert b.partly_late <= a.partly_late + a.fully_late and b.fully_late <= a.fully_late


def test_hot_group_of_copies(spark):
    # one made-up trade resent 20,000 times, one copy every 100 ms, plus exact repeats
    n = 20_000
    rows = [("KRW-HOT", 1.0, 1.0, 0, "BID", 42, i % 4, i, i * 100) for i in range(n)]
    df = spark.createDataFrame(
        rows,
        "code string, trade_price double, trade_volume double, trade_timestamp bigint, ask_bid string, "
        "sequential_id bigint, msg_partition int, msg_offset bigint, arrival_ms bigint",
    )
    kept = sorted(r.arrival_ms for r in ttl_dedup(df.unionByName(df), P.ttl_ms).collect())
    assert kept == list(range(0, n * 100, P.ttl_ms))
