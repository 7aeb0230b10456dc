"""Every output of the ranking jobs, and the reports on them, on a small made-up feed against plain Python."""

from __future__ import annotations

import datetime
import json
import math
import random
from collections import Counter, defaultdict

import brute
import pyarrow.parquet as pq
import pytest
from conftest import records_df, trade_json

from tickflow.params import JobParams
from tickflow.plans import followup, jobs, reports, runs, streams

P = JobParams()
MINUTE = 60_000
START = 1_782_082_800_000  # 2026-06-21 23:00 UTC


def write_feed(spark, folder, rows):
    records_df(spark, rows).write.parquet(f"{folder}/trade_messages.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Half an hour of made-up trades: some late, repeated, changed, mistyped or broken."""
    rng, rows, offsets = random.Random(12), [], [0, 0]
    for n in range(300):
        time = START + rng.randrange(30 * MINUTE)
        arrival = time + rng.choice([20, 20, 20, 9_000, 400_000])
        value = trade_json(f"KRW-{rng.choice('AAABCDÄ')}", rng.choice([100.0, 101.5, 7.25]), rng.choice([0.5, 2.0]), rng.choice(["BID", "ASK"]), time, n)
        for copy in range(rng.choice([1, 1, 1, 2])):
            again = value.replace(b"101.5", b"99.5") if copy and n % 2 else value
            part = rng.randrange(2)
            offsets[part] += rng.choice([1, 1, 1, 1, 4])
            rows.append((part, offsets[part], arrival + copy * rng.choice([5, 700_000]), again))
    for value in (b"{", None, b"[1]", b'{"code":"KRW-A"}', trade_json(price="2.5", seq="900", ts=START), trade_json(price=[], side=None, seq=901, ts=START)):
        offsets[0] += 1
        rows.append((0, offsets[0], START + 5, value))
    folder = write_feed(spark, tmp_path_factory.mktemp("feed"), rows + rows[:9])
    trades, rejects = brute.read_feed(spark, folder)
    kept = brute.ttl_dedup(trades, P.ttl_ms)
    return folder, trades, rejects, brute.watermarks(trades, P.delay_ms), kept


def flat_ranking(feed, late=False):
    """{(window_start, code): (position, rank, volume, amount, count)} of closed windows."""
    _, trades, _, wm, kept = feed
    closed = max(t["trade_timestamp"] for t in trades) - P.delay_ms
    totals = brute.window_totals(kept, wm, P.size_ms, P.slide_ms, lateness=not late)
    totals = {k: v for k, v in totals.items() if k[0] + P.size_ms <= closed}
    ranks = brute.rank_windows([(w, c, v[0] * v[1]) for (w, c), v in totals.items()], P.top_n)
    return {k: (*ranks[k], *totals[k]) for k in ranks}


def by_window(flat):
    out = defaultdict(list)
    for (window, code), entry in sorted(flat.items(), key=lambda item: (item[0][0], item[1][0])):
        out[window].append((code, *entry[1:]))
    return dict(out)


def test_a_lone_trade_fills_nine_rankings(spark, tmp_path):
    folder = write_feed(spark, tmp_path, [(0, 1, 610_000, trade_json("KRW-BTC", 100.0, 1.5, "BID", 610_000, 1))])
    ranked = Counter(r.window_end for r in reports.rewindowed_ranking(spark, folder).collect())
    assert [ranked[end] for end in sorted(ranked)] == [1, 2, 3, 4, 5, 4, 3, 2, 1]
    gathered = reports.rewindowed_aggregates(spark, folder).collect()
    assert len(gathered) == 25
    assert all(r.outer_end - 5 * MINUTE < r.inner_end <= r.outer_end and r.sum_trade_amount == 150.0 for r in gathered)


def test_golden_line(spark, tmp_path):
    rows = [(0, 1, 610_000, trade_json("KRW-BTC", 100.0, 1.5, "BID", 610_000, 1)), (0, 2, 700_000, trade_json(ts=665_000, seq=2))]
    lines = [r.line for r in reports.ranking_lines(spark, write_feed(spark, tmp_path, rows)).collect()]
    assert lines == [
        "RankingResult{windowStart=360000, windowEnd=660000, entries=[RankingEntry{rank=1, code=KRW-BTC, "
        "volume=1.5, amount=150.0, metric=225.0, count=1, windowEnd=660000}]}"
    ]


def test_nested_json_topic_and_text_hold_the_ranking(spark, feed):
    folder, want = feed[0], by_window(flat_ranking(feed))
    nested = {r.window_start: r for r in reports.nested_rankings(spark, folder).collect()}
    assert {w: [(e.code, e["rank"], e.sum_trade_volume, e.sum_trade_amount, e.trade_count) for e in r.entries] for w, r in nested.items()} == want
    assert all(e.window_end == w + P.size_ms for w, r in nested.items() for e in r.entries)
    documents = {r.window_start: json.loads(r.json) for r in reports.ranking_documents(spark, folder).collect()}
    assert {w: [(e["code"], e["rank"], e["volume"], e["amount"], e["count"]) for e in d["entries"]] for w, d in documents.items()} == want
    records = {r.key: json.loads(r.value) for r in reports.ranking_topic_records(spark, folder).collect()}
    assert records == {str(w + P.size_ms): d for w, d in documents.items()}
    assert {r.window_start: r.entries for r in reports.nonempty_rankings(spark, folder).collect()} == {w: len(e) for w, e in want.items()}
    assert reports.nonempty_rankings(spark, folder, top_n=0).count() == 0


def test_jobs_and_streams_publish_the_ranking(spark, feed):
    folder, want = feed[0], flat_ranking(feed)

    def rows(df):
        return {(r.window_start, r.code): (r.position, r["rank"], r.sum_trade_volume, r.sum_trade_amount, r.trade_count) for r in df.collect()}

    assert rows(runs.aligned_ranking_job(spark, folder)) == want
    assert rows(runs.ranking_history_table(spark, folder)) == want
    lines = sorted(r.line for r in reports.ranking_lines(spark, folder).collect())
    assert sorted(r.line for r in runs.ranking_text_sink(spark, folder).collect()) == lines
    low, high = START + 10 * MINUTE, START + 15 * MINUTE
    found = runs.ranking_history_lookup(spark, folder, "KRW-A", *(datetime.datetime.fromtimestamp(t / 1000, datetime.timezone.utc) for t in (low, high)))
    assert {r.window_start for r in found.collect()} == {w for w, code in want if code == "KRW-A" and low <= w + P.size_ms < high}


def test_history_files_are_sorted_by_market(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = [(w * MINUTE, (w + 5) * MINUTE, 1, 1, f"KRW-{m:04}", 1.0, 1.0, 1.0, 1) for w in range(40) for m in range(200)]
    schema = ", ".join(f.strip() for f in jobs.HISTORY_SCHEMA.split(",")[:-1])
    rankings = spark.createDataFrame(rows, schema)
    assert [jobs.append_history(rankings, path) for _ in range(2)] == [8000, 0]
    for file in (tmp_path / "history").rglob("*.parquet"):
        table = pq.ParquetFile(file)
        codes = table.read(columns=["code"]).column("code").to_pylist()
        assert codes == sorted(codes)
    found = jobs.history_lookup(spark, path, 0, 20 * MINUTE, "KRW-0007").collect()
    assert sorted(r.window_end for r in found) == [(w + 5) * MINUTE for w in range(15)]


def test_quarantine_and_coerced_values(spark, feed):
    folder, trades, rejects, _, _ = feed
    got = {(r.msg_partition, r.msg_offset): r.value and bytes(r.value) for r in runs.quarantined_records(spark, folder).collect()}
    assert len(got) == len(rejects) and sorted(got.values(), key=str) == sorted([b"{", None, b"[1]", b'{"code":"KRW-A"}'], key=str)
    coerced = {r.sequential_id: (r.trade_price, r.ask_bid, r.coerced_fields) for r in reports.coerced_records(spark, folder).collect()}
    assert coerced == {900: (2.5, "BID", 2), 901: (0.0, "null", 2)}
    landed = runs.landed_trades(spark, folder)
    assert landed.count() == len(trades)


def test_other_windows_and_lag(spark, feed):
    folder, trades, _, wm, kept = feed
    totals = brute.window_totals(kept, wm, 300 * MINUTE, 60 * MINUTE)
    want = brute.rank_windows([(w, c, v[0] * v[1]) for (w, c), v in totals.items()], P.top_n)
    assert {(r.window_start, r.code): (r.position, r["rank"]) for r in reports.hourly_ranking(spark, folder).collect()} == want
    first = {}
    for t in sorted(trades, key=brute.arrival_key):
        first.setdefault((t["code"], t["sequential_id"]), t)
    lags = defaultdict(list)
    for t in first.values():
        lags[t["code"]].append(t["arrival_ms"] - t["trade_timestamp"])
    for r in reports.feed_lag_quantiles(spark, folder).collect():
        ordered = sorted(lags.pop(r.code))
        assert r.trades == len(ordered)
        assert [r.p50_ms, r.p90_ms, r.p99_ms] == [ordered[math.ceil(q * len(ordered)) - 1] for q in (0.5, 0.9, 0.99)]
    assert not lags


def test_reconciliation_lists_only_differing_days(spark, feed):
    folder = feed[0]
    right = reports.daily_trade_totals(spark, folder).collect()
    written = datetime.datetime(2026, 6, 23)
    stored = [(r.day, r.code, 1, r.sum_trade_volume, r.sum_trade_amount, r.trade_count + (r.code == "KRW-B"), written) for r in right if r.code != "KRW-C"]
    schema = "day date, code string, version int, sum_trade_volume double, sum_trade_amount double, trade_count long, written_at timestamp"
    spark.createDataFrame(stored, schema).write.mode("overwrite").parquet(f"{folder}/daily_totals.parquet")
    got = {(r.day, r.code): r.count_diff for r in reports.totals_reconciliation(spark, folder).collect()}
    assert got == {(r.day, r.code): -1 if r.code == "KRW-B" else None for r in right if r.code in ("KRW-B", "KRW-C")}


def test_leaderboard_shows_the_last_ranking(spark, tmp_path):
    entries = [{"rank": n, "code": f"KRW-{n}", "volume": 0.125, "amount": 2.5, "metric": -1.005, "count": 1, "windowEnd": 9} for n in (1, 1, 3, 4)]
    body = json.dumps({"windowStart": 1, "windowEnd": 9, "entries": entries})
    schema = "post_id long, received_at timestamp, content_type string, body string"
    rows = [(2, datetime.datetime(2026, 6, 22), None, body), (1, datetime.datetime(2026, 6, 21), None, "{}")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/ranking_posts.parquet")
    got = [tuple(r)[:8] for r in reports.leaderboard(spark, str(tmp_path)).orderBy("position").collect()]
    shown = ("0.12", "2", "-1.00")
    assert got == [(n + 1, r, f"KRW-{r}", *shown, m, 4) for n, (r, m) in enumerate([(1, "gold"), (1, "gold"), (3, "bronze"), (4, None)])]


def test_clock_dedup_of_a_fast_replay_keeps_first_copies(spark, feed):
    folder, trades = feed[:2]
    got = sorted((r.code, r.sequential_id) for r in streams.stream_clock_dedup(spark, folder).collect())
    assert got == sorted({(t["code"], t["sequential_id"]) for t in trades})


def test_conflicting_copies_and_missing_offsets(spark, feed):
    folder, trades, rejects, _, _ = feed
    copies = defaultdict(list)
    for t in sorted(trades, key=brute.arrival_key):
        copies[t["code"], t["sequential_id"]].append(t)
    want = {}
    for trade, found in copies.items():
        differing = [c for c in followup.CONTENT if len({t[c] for t in found}) > 1]
        if differing:
            amounts = [t["trade_price"] * t["trade_volume"] * (1 if t["ask_bid"] == "BID" else -1) for t in (found[0], found[-1])]
            want[trade] = (len(found), differing, *amounts)
    got = {(r.code, r.sequential_id): tuple(r)[2:] for r in followup.trade_conflicts(spark, folder).collect()}
    assert got == want and want
    records = spark.read.parquet(f"{folder}/trade_messages.parquet")
    held = {(r.msg_partition, r.msg_offset): r.msg_ts for r in records.collect()}
    for block in (1_000_000, 7):
        gaps = followup.offset_gaps(records, block).collect()
        missing = [(r.msg_partition, n) for r in gaps for n in range(r.first_missing, r.last_missing + 1)]
        spans = {p: [o for q, o in held if q == p] for p in (0, 1)}
        assert sorted(missing) == sorted((p, n) for p, o in spans.items() for n in range(min(o), max(o)) if (p, n) not in held)
        assert all(r.before_ts == held[r.msg_partition, r.first_missing - 1] and r.after_ts == held[r.msg_partition, r.last_missing + 1] for r in gaps)


def test_late_impact(spark, feed):
    folder, _, _, wm, kept = feed
    published, full = flat_ranking(feed), flat_ranking(feed, late=True)
    late = Counter()
    for t in kept:
        pane = t["trade_timestamp"] // MINUTE * MINUTE
        seen = wm[t["msg_partition"], t["msg_offset"]]
        late.update(pane - j * MINUTE for j in range(5) if seen is not None and pane - j * MINUTE + P.size_ms <= seen)
    want = {}
    for window in {w for w, _ in [*published, *full]}:
        a, b = ({c: v[1] for (w, c), v in side.items() if w == window} for side in (published, full))
        want[window] = (window + P.size_ms, late[window], sorted(set(b) - set(a)), sorted(set(a) - set(b)), sum(a[c] != b[c] for c in set(a) & set(b)))
    assert {r.window_start: tuple(r)[1:] for r in followup.ranking_late_impact(spark, folder).collect()} == want


def test_price_followup(spark, feed):
    folder, trades, _, _, kept = feed
    until = max(t["trade_timestamp"] for t in trades)
    priced = sorted((t for t in kept if t["trade_price"] > 0), key=lambda t: (t["trade_timestamp"], t["sequential_id"], *brute.arrival_key(t)))

    def price(code, time):
        return next((t["trade_price"] for t in reversed(priced) if t["code"] == code and t["trade_timestamp"] < time), None)

    changes = defaultdict(list)
    for (window, code), entry in flat_ranking(feed).items():
        end = window + P.size_ms
        for horizon in (5, 15, 60):
            if end + horizon * MINUTE <= until and price(code, end):
                changes[entry[1], horizon].append(price(code, end + horizon * MINUTE) / price(code, end) - 1)
    got = {(r["rank"], r.horizon_min): (r.entries, r.mean_change, r.risen_share) for r in followup.ranking_price_followup(spark, folder).collect()}
    assert set(got) == set(changes)
    for k, found in changes.items():
        assert got[k] == pytest.approx((len(found), sum(found) / len(found), sum(c > 0 for c in found) / len(found)), abs=1e-12)
