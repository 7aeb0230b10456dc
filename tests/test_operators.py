"""Single operators on small, hand-built inputs (including odd rows)."""

from __future__ import annotations

import json

import pytest
from conftest import records_df, trade_json
from pyspark.sql import functions as F

from tickflow.functions.decode import parse_records
from tickflow.functions.render import fixed_text, java_double_text
from tickflow.operators.dedup import first_arrivals, ttl_dedup
from tickflow.operators.eventtime import explode_windows, with_watermark
from tickflow.operators.ranking import rank_by_metric
from tickflow.operators.totals import as_double, day_totals, exact_sum, merge_aggs, merged_sum, signed_amount, total_aggs, window_totals
from tickflow.params import JobParams

P = JobParams()


def _trades(spark, rows):
    """(code, price, volume, side, ts[, seq, arrival]) -> trade rows."""
    out = []
    for i, r in enumerate(rows):
        code, price, volume, side, ts = r[:5]
        seq = r[5] if len(r) > 5 else 0
        arrival = r[6] if len(r) > 6 else ts
        out.append((code, float(price), float(volume), int(ts), side, seq, 0, i, arrival))
    return spark.createDataFrame(
        out,
        "code string, trade_price double, trade_volume double, trade_timestamp bigint, ask_bid string, "
        "sequential_id bigint, msg_partition int, msg_offset bigint, arrival_ms bigint",
    )


def _totals(df):
    r = as_double(df.agg(*total_aggs())).first()
    return (r.sum_trade_volume, r.sum_trade_amount, r.trade_count)


# --- aggregation vectors -------------------------------------------------------------


def test_buy_is_positive(spark):
    assert _totals(_trades(spark, [("KRW-BTC", 100, 1.5, "BID", 1000)])) == (1.5, 150.0, 1)


def test_sell_is_negative_volume_positive(spark):
    assert _totals(_trades(spark, [("KRW-BTC", 100, 1.5, "ASK", 1000)])) == (1.5, -150.0, 1)


def test_mixed_sides(spark):
    rows = [("KRW-BTC", 100, 1.5, "BID", 1000), ("KRW-BTC", 110, 2, "BID", 1001), ("KRW-BTC", 90, 1, "ASK", 1002)]
    assert _totals(_trades(spark, rows)) == (4.5, 280.0, 3)


def test_merge_partials_and_code(spark):
    parts = spark.createDataFrame(
        [("KRW-BTC", 100.0, 5000.0, 5), ("KRW-BTC", 80.0, 4000.0, 4)],
        "code string, sum_trade_volume double, sum_trade_amount double, trade_count bigint",
    )
    parts = parts.groupBy("code", "trade_count").agg(
        *[exact_sum(F.col(c)).alias(c) for c in ("sum_trade_volume", "sum_trade_amount")]
    )
    r = as_double(parts.groupBy("code").agg(*merge_aggs())).first()
    assert (r.code, r.sum_trade_volume, r.sum_trade_amount, r.trade_count) == ("KRW-BTC", 180.0, 9000.0, 9)


@pytest.mark.parametrize("side", ["bid", "", "null", " BID", "SELL"])
def test_unknown_side_is_a_sell(spark, side):
    df = _trades(spark, [("KRW-ETH", 200, 2, side, 1000)])
    assert df.select(signed_amount().alias("a")).first().a == -400.0


# --- ranking vectors -----------------------------------------------------------------


def _rank(spark, rows, top_n=20, metric_col=None):
    df = spark.createDataFrame(
        [(1000, c, float(v), float(a), n) for c, v, a, n in rows],
        "window_start bigint, code string, sum_trade_volume double, sum_trade_amount double, trade_count bigint",
    )
    df = df.withColumn("metric", F.col("sum_trade_volume") * F.col("sum_trade_amount"))
    out = rank_by_metric(df, ["window_start"], ("code",), "metric", max_rank=top_n)
    return [(r.code, r.rank) for r in out.orderBy("position").collect()]


def test_basic_ranking(spark):
    got = _rank(spark, [("KRW-BTC", 100, 5e6, 10), ("KRW-ETH", 80, 4e6, 8), ("KRW-XRP", 60, 3e6, 6)])
    assert got == [("KRW-BTC", 1), ("KRW-ETH", 2), ("KRW-XRP", 3)]


def test_dense_rank_with_ties(spark):
    got = _rank(spark, [("KRW-BTC", 100, 1000, 10), ("KRW-ETH", 100, 1000, 8), ("KRW-XRP", 90, 900, 6)])
    assert got == [("KRW-BTC", 1), ("KRW-ETH", 1), ("KRW-XRP", 2)]


def test_top_20_limit(spark):
    rows = [(f"KRW-XXX{i:02d}", 100 - i, 1000, 10) for i in range(25)]
    got = _rank(spark, rows)
    assert len(got) == 20 and got[-1][1] == 20


def test_empty_input(spark):
    assert _rank(spark, []) == []


def test_negative_metric_sorts_last(spark):
    got = _rank(spark, [("KRW-BTC", 100, -500000, 10), ("KRW-ETH", 80, 400000, 8)])
    assert got == [("KRW-ETH", 1), ("KRW-BTC", 2)]


def test_fewer_than_n(spark):
    rows = [("KRW-BTC", 100, 1000, 10), ("KRW-ETH", 80, 800, 8), ("KRW-XRP", 60, 600, 6), ("KRW-SOL", 40, 400, 4), ("KRW-ADA", 20, 200, 2)]
    got = _rank(spark, rows)
    assert len(got) == 5 and got[-1][1] == 5


def _rank_metrics(spark, metrics, top_n=None):
    df = spark.createDataFrame([(1, f"C{i}", float(m)) for i, m in enumerate(metrics)], "w int, code string, metric double")
    out = rank_by_metric(df, ["w"], ("code",), "metric", max_rank=top_n)
    return [r.rank for r in out.orderBy("position").collect()]


def test_anchored_epsilon(spark):
    assert _rank_metrics(spark, [1.8e-9, 1.2e-9, 0.6e-9, 0.0]) == [1, 1, 2, 2]


def test_long_near_tie_chain(spark):
    metrics = [i * 0.6e-9 for i in range(40, -1, -1)]
    want, rank, anchor = [], 0, None
    for m in metrics:
        if anchor is None or abs(m - anchor) > 1e-9:
            rank, anchor = rank + 1, m
        want.append(rank)
    assert _rank_metrics(spark, metrics) == want


def test_tie_at_cut_keeps_all(spark):
    assert len(_rank_metrics(spark, [9, 5, 5, 1], top_n=2)) == 3


def test_non_positive_cut_keeps_nothing(spark):
    assert _rank_metrics(spark, [3, 2, 1], top_n=0) == []


def test_code_breaks_ties_by_bytes(spark):
    df = spark.createDataFrame([(1, "b", 1.0), (1, "B", 1.0), (1, "a", 1.0)], "w int, code string, metric double")
    out = rank_by_metric(df, ["w"], ("code",), "metric")
    assert [r.code for r in out.orderBy("position").collect()] == ["B", "a", "b"]


# --- dedup ----------------------------------------------------------------------------


def test_same_id_two_codes_both_kept(spark):
    df = _trades(spark, [("A", 1, 1, "BID", 0, 1, 0), ("B", 1, 1, "BID", 0, 1, 0)])
    assert ttl_dedup(df, P.ttl_ms).count() == 2


def test_first_copy_wins_payload(spark):
    df = _trades(spark, [("A", 100, 1, "BID", 0, 7, 0), ("A", 200, 1, "BID", 0, 7, 5)])
    assert [r.trade_price for r in first_arrivals(df).collect()] == [100.0]


def test_ttl_not_extended_by_dropped_copies(spark):
    minute = 60_000
    rows = [("A", 1, 1, "BID", 0, 7, t * minute) for t in (0, 6, 12, 18)]
    kept = sorted(r.arrival_ms for r in ttl_dedup(_trades(spark, rows), P.ttl_ms).collect())
    assert kept == [0, 12 * minute]


def test_exact_repeats_change_nothing(spark):
    rows = [("A", 1, 1, "BID", 0, 7, 0)]
    df = _trades(spark, rows)
    assert ttl_dedup(df.unionByName(df), P.ttl_ms).count() == 1


# --- windows ----------------------------------------------------------------------------


def test_window_edge(spark):
    df = _trades(spark, [("A", 1, 1, "BID", 600_000)])
    ends = sorted(r.window_end for r in explode_windows(df, "trade_timestamp", P).collect())
    assert ends == [660_000, 720_000, 780_000, 840_000, 900_000]


def test_tumbling_when_size_equals_slide(spark):
    df = _trades(spark, [("A", 1, 1, "BID", 61_000)])
    p = JobParams(size_ms=60_000, slide_ms=60_000)
    assert [(r.window_start, r.window_end) for r in explode_windows(df, "trade_timestamp", p).collect()] == [(60_000, 120_000)]


def test_slide_larger_than_size_is_an_error():
    with pytest.raises(ValueError):
        JobParams(size_ms=60_000, slide_ms=120_000)


def test_late_trade_counts_only_in_open_windows(spark):
    # a trade at 620 s arriving when the watermark is 730 s - 5 s misses the windows ending 660 and 720
    df = _trades(spark, [("A", 1, 1, "BID", 620_000, 4, 731_000)]).withColumn("watermark_ms", F.lit(725_000))
    ends = sorted(r.window_end for r in window_totals(df, P).collect())
    assert ends == [780_000, 840_000, 900_000]


# --- decoding ---------------------------------------------------------------------------


def _decode(spark, values):
    rows = [(0, i, 1000 + i, v) for i, v in enumerate(values)]
    out = parse_records(records_df(spark, rows), with_coercions=True).orderBy("msg_offset").collect()
    return out


def test_decode_reasons(spark):
    good = trade_json()
    bad_utf8 = b'{"code":"\xff","trade_price":1,"trade_volume":1,"ask_bid":"BID","trade_timestamp":1,"sequential_id":1}'
    values = [
        good,
        None,
        b"",
        b"{'code':'A'}",
        b"[1]",
        b'{"code":"A"}',
        trade_json(volume=None)[:-1] + b', "trade_price": NaN}',
        bad_utf8,
        json.dumps({"code": "A", "trade_price": "Infinity", "trade_volume": 1, "ask_bid": "BID",
                    "trade_timestamp": 1, "sequential_id": 1}).encode(),
    ]
    reasons = [r.reason for r in _decode(spark, values)]
    assert reasons == [None, "null_value", "not_json", "not_json", "not_object", "missing_key", "not_json",
                       "not_json", "non_finite"]


def test_decode_coercions(spark):
    values = [
        trade_json(price="1.5", seq="178209505798800000"),
        trade_json(volume=True, ts="1.9"),
        trade_json(code=None, side=None, volume=[], seq={}),
        b'{"code":"A","code":"B","trade_price":2,"trade_volume":3,"ask_bid":"ASK",'
        b'"trade_timestamp":5,"sequential_id":6} trailing text',
    ]
    rows = _decode(spark, values)
    assert (rows[0].trade_price, rows[0].sequential_id, rows[0].coerced_fields) == (1.5, 178209505798800000, 2)
    assert (rows[1].trade_volume, rows[1].trade_timestamp, rows[1].coerced_fields) == (1.0, 1, 2)
    assert (rows[2].code, rows[2].ask_bid, rows[2].trade_volume, rows[2].sequential_id) == ("null", "null", 0.0, 0)
    assert rows[2].coerced_fields == 4
    assert (rows[3].reason, rows[3].code) == (None, "B")


# --- text forms ---------------------------------------------------------------------------


@pytest.mark.parametrize(
    "x,text",
    [(150.0, "150.0"), (5e7, "5.0E7"), (1e-4, "1.0E-4"), (-0.0, "-0.0"), (0.001, "0.001"),
     (1234567.5, "1234567.5"), (1e7, "1.0E7"), (-2.5e-5, "-2.5E-5"), (0.1 + 0.2, "0.30000000000000004")],
)
def test_java_double_text(x, text):
    assert java_double_text(x) == text


def test_display_rounding_is_half_even_on_binary_value():
    assert fixed_text(0.125, 2) == "0.12"
    assert fixed_text(2.675, 2) == "2.67"
    assert fixed_text(-0.4, 0) == "-0"


# --- per-partition watermark ----------------------------------------------------------------


def test_partition_min_watermark_waits_for_every_partition(spark):
    from tickflow.operators.partition_watermark import with_partition_min_watermark

    # made-up arrivals: partition 0 runs ahead, partition 1 lags, both deliver eventually
    rows = [
        ("A", 1, 1, "BID", 100_000, 1, 10),
        ("A", 1, 1, "BID", 200_000, 2, 20),
        ("A", 1, 1, "BID", 50_000, 3, 30),
        ("A", 1, 1, "BID", 300_000, 4, 40),
    ]
    df = _trades(spark, rows).withColumn("msg_partition", F.when(F.col("msg_offset") == 1, 1).otherwise(0))
    got = {r.sequential_id: r.watermark_ms for r in with_partition_min_watermark(df, 5_000).collect()}
    # up to arrival 20 not every partition has delivered an earlier record: no watermark
    assert got[1] is None and got[2] is None
    # at arrival 30: partition 0 max 100_000, partition 1 max 200_000 -> min 100_000 - 5_000
    assert got[3] == 95_000
    # at arrival 40: partition 0 max 100_000 (the 50_000 trade is lower), partition 1 200_000
    assert got[4] == 95_000


def test_partition_min_watermark_counts_earlier_rows_of_the_same_millisecond(spark):
    from tickflow.operators.partition_watermark import with_partition_min_watermark

    # made-up arrivals: two records in the same millisecond, partition 0 before partition 1
    rows = [
        ("A", 1, 1, "BID", 100_000, 1, 10),
        ("A", 1, 1, "BID", 200_000, 2, 20),
        ("A", 1, 1, "BID", 150_000, 3, 20),
        ("A", 1, 1, "BID", 120_000, 4, 20),
    ]
    df = _trades(spark, rows).withColumn("msg_partition", F.when(F.col("msg_offset") >= 2, 1).otherwise(0))
    got = {r.sequential_id: r.watermark_ms for r in with_partition_min_watermark(df, 5_000).collect()}
    # seq 3 is partition 1's first record; seq 4 sees seq 2 (partition 0) and seq 3
    # (partition 1, lower offset) from its own millisecond
    assert got == {1: None, 2: None, 3: None, 4: 145_000}


def test_container_in_text_field_gives_empty_text(spark):
    rows = _decode(spark, [trade_json(code=[1, 2]), trade_json(side={"a": 1}), trade_json(code=7)])
    assert (rows[0].code, rows[0].coerced_fields) == ("", 1)
    assert (rows[1].ask_bid, rows[1].coerced_fields) == ("", 1)
    assert (rows[2].code, rows[2].coerced_fields) == ("7", 1)


# --- extreme values and exact texts ---------------------------------------------------


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_of_very_large_and_small_amounts(spark, ansi):
    """Made-up trades far outside usual prices; the totals are those of plain doubles."""
    rows = [("A", 1e21, 2.0, "BID", 1000), ("A", 3.0, 1.0, "BID", 1001), ("B", 1.524155677e-12, 1.0, "BID", 1000)]
    rows += [("C", 5.0, 1.0, "ASK", 2**63 - 1), ("C", 5.0, 1.0, "ASK", -(2**63)), ("C", 5.0, 1.0, "ASK", 1000)]
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        trades = _trades(spark, rows).withColumn("watermark_ms", F.lit(0).cast("bigint"))
        got = {(r.code, r.window_start): r for r in window_totals(trades, P).collect()}
        days = {(r.code, r.day) for r in day_totals(trades).collect()}
        watermarks = with_watermark(trades, 5_000).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got["A", 0].trade_count == 2 and got["A", 0].sum_trade_amount == pytest.approx(2e21, rel=1e-9)
    assert got["B", 0].sum_trade_amount == pytest.approx(1.524155677e-12, rel=1e-9)
    assert got["C", 0].sum_trade_amount == -5.0
    assert ("C", None) in days and len(watermarks) == len(rows)


def test_numbers_in_text_fields_and_truncated_fractions(spark):
    raw = ["1.0", "17", "true", '"1.50"', "-0.25", "1.50", "1E2", "5e7"]
    body = '{"code":%s,"trade_price":1,"trade_volume":1,"ask_bid":"BID","trade_timestamp":"1.9999999","sequential_id":"-7.99"}'
    rows = parse_records(records_df(spark, [(0, i, 1, (body % c).encode()) for i, c in enumerate(raw)])).orderBy("msg_offset").collect()
    assert [r.code for r in rows] == ["1.0", "17", "true", "1.50", "-0.25", "1.5", "100.0", "5.0E7"]
    assert {(r.trade_timestamp, r.sequential_id) for r in rows} == {(1, -7)}


def test_only_decimal_text_is_a_number(spark):
    raw = ["1.5d", "0x1p3", "1.5", " 2e1 ", "-.5", "7.", "Infinity", "1,5"]
    rows = _decode(spark, [trade_json(price=text) for text in raw])
    assert [r.trade_price for r in rows] == [0, 0, 1.5, 20, -0.5, 7, 0, 0]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_beyond_the_exact_digits(spark, ansi):
    df = spark.range(1000).select(F.lit(9e11).alias("v"), (F.col("id") % 7).alias("g")).crossJoin(spark.range(120_000).select())
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        whole = as_double(df.agg(exact_sum(F.col("v")).alias("t")), ["t"]).first().t
        parts = df.groupBy("g").agg(exact_sum(F.col("v")).alias("t"))
        merged = as_double(parts.agg(merged_sum("t").alias("t")), ["t"]).first().t
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert whole == pytest.approx(1.08e20, rel=1e-9) and merged == pytest.approx(1.08e20, rel=1e-9)


@pytest.mark.parametrize("partitions", [1, 4])
def test_partition_min_watermark_equals_a_plain_walk(spark, partitions):
    import random

    from tickflow.operators.partition_watermark import with_partition_min_watermark

    rng = random.Random(partitions)
    rows = [("A", 1, 1, "BID", rng.randint(0, 10**6), n, rng.randint(0, 200_000)) for n in range(600)]
    df = _trades(spark, rows).withColumn("msg_partition", (F.col("sequential_id") % partitions).cast("int"))
    tops, want = {0: 77} if partitions == 1 else {}, {}
    start = spark.createDataFrame(list(tops.items()), "msg_partition int, top long")
    for r in sorted(df.collect(), key=lambda r: (r.arrival_ms, r.msg_partition, r.msg_offset)):
        want[r.sequential_id] = min(tops.values()) - 5 if len(tops) == partitions else None
        tops[r.msg_partition] = max(r.trade_timestamp, tops.get(r.msg_partition, r.trade_timestamp))
    got = with_partition_min_watermark(df, 5, partitions, start).collect()
    assert {r.sequential_id: r.watermark_ms for r in got} == want


def test_partition_min_watermark_plan_does_not_grow_with_partitions(spark):
    from tickflow.operators.partition_watermark import with_partition_min_watermark

    df = _trades(spark, [("A", 1, 1, "BID", 1, 1, 1)])
    plans = [with_partition_min_watermark(df, 5, n)._jdf.queryExecution().optimizedPlan().treeString() for n in (3, 300)]
    assert plans[0].count("\n") == plans[1].count("\n")


def test_crowded_keys_are_kept_like_walked_ones(spark):
    import random

    rng = random.Random(2)
    # made-up copies: a trade repeated all the time, one with long pauses, ordinary ones
    rows = [("HOT", 1, 1, "BID", 0, 1, rng.randint(-50_000, 50_000)) for _ in range(1500)]
    rows += [("GAPS", 1, 1, "BID", 0, 2, 100 * n * n) for n in range(60)] + [("EDGE", 1, 1, "BID", 0, 3, 1000 * n) for n in range(40)]
    rows += [("FEW", 1, 1, "BID", 0, n, 7 * n) for n in range(30)] * 2
    df = _trades(spark, rows)
    walked, spread = (sorted(map(tuple, ttl_dedup(df, 1000, crowd=crowd).collect())) for crowd in (None, 10))
    assert spread == walked and len(walked) > 200
