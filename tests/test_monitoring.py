"""Monitoring reports on small made-up trades."""

from __future__ import annotations

import datetime
import json

from tickflow.plans.monitoring import activity, candles, churn, daily_leaders, delivery, silent_spans

HOUR = 3_600_000


def test_activity(spark):
    rows = [(5, "A", 2.0, 3.0, "BID", 9), (6, "A", 3.0, 2.0, "bid", 4), (7, "A", 1.0, 1.0, "BID", -1), (HOUR, "A", 0.0, 1.0, "ASK", 2)]
    trades = spark.createDataFrame(
        rows, "trade_timestamp bigint, code string, trade_price double, trade_volume double, ask_bid string, sequential_id bigint"
    )
    got = {tuple(r) for r in activity(trades).collect()}
    assert got == {(0, "A", 3, 2 / 3, 6.0, 4), (HOUR, "A", 1, 0.0, 0.0, 2)}


def test_churn_skips_unpublished_windows(spark):
    ranks = [(0, "A"), (0, "B"), (60, "B"), (60, "C"), (60, "a"), (240, "B"), (240, "C"), (240, "a")]
    rows = churn(spark.createDataFrame([(w, w + 300, c) for w, c in ranks], "window_start bigint, window_end bigint, code string"))
    got = [tuple(r) for r in rows.orderBy("window_start").collect()]
    assert got == [(60, 360, 300, ["C", "a"], ["A"], 1), (240, 540, 360, [], [], 3)]


def test_silent_spans(spark):
    arrivals = {0: [(1_000, 50), (61_000, 40), (121_001, 90), (300_000, 95)], 1: [(100_000, 70), (100_500, 7_000)], 2: []}
    trades = spark.createDataFrame(
        [(p, a, t) for p, own in arrivals.items() for a, t in own], "msg_partition int, arrival_ms bigint, trade_timestamp bigint"
    )
    records = spark.createDataFrame([(p,) for p in (0, 0, 1, 2)], "msg_partition int")
    got = {tuple(r) for r in silent_spans(records, trades, 60_000, 5_000).collect()}
    assert got == {
        (0, 61_000, 121_001, 60_001, True, -4_950),
        (0, 121_001, 300_000, 178_999, True, -4_910),
        (1, 1_000, 100_000, 99_000, True, None),
        (1, 100_500, 300_000, 199_500, False, 2_000),
        (2, 1_000, 300_000, 299_000, False, None),
    }


def test_candles(spark):
    rows = [
        (60_000, 7, 5.0, 1.0, 10, 0, 2),
        (60_000, 3, 4.0, 0.0, 20, 0, 3),
        (119_999, 1, 6.0, 2.0, 5, 0, 1),
        (119_999, 1, 9.0, 1.0, 900_000, 0, 9),  # the same trade number, let through again
        (120_000, 2, 0.0, 5.0, 30, 0, 4),  # no usable price
    ]
    trades = spark.createDataFrame(
        rows,
        "trade_timestamp bigint, sequential_id bigint, trade_price double, trade_volume double, arrival_ms bigint, "
        "msg_partition int, msg_offset bigint",
    ).selectExpr("*", "'A' as code")
    assert [tuple(r) for r in candles(trades).collect()] == [(60_000, "A", 4.0, 9.0, 4.0, 9.0, 4.0, 26.0, 4)]


def test_daily_leaders(spark):
    day = datetime.date(2026, 6, 21)
    rows = [(day, "A", end * 60_000, rank) for end, rank in ((1, 1), (2, 3), (4, 1), (5, 1), (6, 2))]
    rows += [(day, "B", 2 * 60_000, 1), (day + datetime.timedelta(1), "A", 7 * 60_000, 4)]
    history = spark.createDataFrame(rows, "day date, code string, window_end bigint, rank int")
    names = ("day", "code", "windows_ranked", "windows_first", "best_rank", "longest_run", "day_windows")
    assert {tuple(r) for r in daily_leaders(history).select(*names).collect()} == {
        (day, "A", 5, 3, 1, 3, 5),
        (day, "B", 1, 1, 1, 1, 5),
        (day + datetime.timedelta(1), "A", 1, 0, 4, 1, 1),
    }


def test_delivery_of_rankings(spark):
    ranking = spark.createDataFrame(
        [(w, w + 300, 1, 1, "A") for w in (0, 60, 120)] + [(w, w + 300, 2, 2, "B") for w in (0, 60, 120)],
        "window_start bigint, window_end bigint, position int, rank int, code string",
    )

    def body(start, *codes):  # made-up posts
        numbers = {"volume": 1, "amount": 1, "metric": 1, "count": 1}
        entries = [{"rank": i, "code": c, **numbers} for i, c in enumerate(codes, start=1)]
        return json.dumps({"windowStart": start, "windowEnd": start + 300, "entries": entries})

    bodies = [body(0, "B", "A"), body(0, "A", "B"), body(60, "B", "A"), body(240), body(120, "A", "B")[:-1]]
    posts = spark.createDataFrame(list(enumerate(bodies)), "post_id bigint, body string").selectExpr(
        "*", "timestamp_millis(post_id) as received_at"
    )
    got = {tuple(r) for r in delivery(ranking, posts).drop("window_end", "first_received_at").collect()}
    assert got == {
        (0, "same", 2, 2, 2, 2),
        (60, "differs", 1, 2, 2, 2),
        (120, "missing", 0, 2, 0, 0),
        (240, "unexpected", 1, 0, 0, 0),
    }
