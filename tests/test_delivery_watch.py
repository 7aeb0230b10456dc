"""Missed deliveries of the live job against a plain-Python version over a whole feed."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickflow.operators.dashboard import delivered_rankings
from tickflow.plans import reports, streams


@pytest.mark.parametrize("restarted", [False, True])
def test_missed_deliveries_equal_a_plain_version(spark, data_dir, restarted):
    folder = os.path.join(data_dir, "sf0.001")
    windows = {(r.window_start, r.window_end) for r in reports.aligned_ranking(spark, folder).collect()}
    trades = sorted((r.arrival_ms, r.trade_timestamp) for r in reports.decoded_trades(spark, folder).collect())
    posts = delivered_rankings(spark.read.parquet(os.path.join(folder, "ranking_posts.parquet")))
    posts = posts.select("window_start", "window_end", F.unix_millis("first_received_at").alias("at")).collect()
    received = {(r.window_start, r.window_end): r.at for r in posts}
    want = set()
    for window in windows:
        published = next(arrival for arrival, time in trades if time >= window[1] + 5_000)
        if published + 60_000 <= trades[-1][0] and received.get(window, published + 60_001) > published + 60_000:
            want.add((*window, published))
    got = [tuple(r) for r in streams.stream_missed_deliveries(spark, folder, restarted).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert want and len(want) < len(windows)
