"""Plain-Python versions of the feed rules, record by record, for cross-checks.

Slow and single-threaded on purpose: each rule is written the obvious way so
the distributed plans can be compared against it on small tables.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

FIELDS = ("code", "trade_price", "trade_volume", "ask_bid", "trade_timestamp", "sequential_id")


def _no_constants(name):
    raise ValueError(f"bare {name} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_no_constants)


def parse_value(raw: bytes | None):
    """(reason, object) for a record value; reason None when it is a JSON object."""
    if raw is None:
        return "null_value", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_json", None
    stripped = text.lstrip(" \t\r\n")
    try:
        obj, _ = _DECODER.raw_decode(stripped)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def _text(v):
    if isinstance(v, str):
        return v
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return ""


def _double(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        s = v.strip()
        try:
            if s.lower() in ("inf", "+inf", "-inf", "infinity", "+infinity", "-infinity", "nan"):
                return float(s) if s in ("NaN", "Infinity", "-Infinity", "+Infinity") else 0.0
            return float(s)
        except ValueError:
            return 0.0
    return 0.0


def _long(v):
    if isinstance(v, bool):
        return 1 if v else 0
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) else 0
    if isinstance(v, str):
        s = v.strip()
        try:
            return int(s)
        except ValueError:
            try:
                f = float(s)
                return int(f) if math.isfinite(f) else 0
            except ValueError:
                return 0
    return 0


def decode(rows):
    """rows: dicts with msg_partition, msg_offset, msg_ts_ms, value.  Returns
    (trades, rejects) -- one entry per distinct (partition, offset)."""
    seen = set()
    trades, rejects = [], []
    for r in rows:
        key = (r["msg_partition"], r["msg_offset"])
        if key in seen:
            continue
        seen.add(key)
        reason, obj = parse_value(r["value"])
        if reason is None and any(f not in obj for f in FIELDS):
            reason = "missing_key"
        if reason is None:
            t = {
                "code": _text(obj["code"]),
                "ask_bid": _text(obj["ask_bid"]),
                "trade_price": _double(obj["trade_price"]),
                "trade_volume": _double(obj["trade_volume"]),
                "trade_timestamp": _long(obj["trade_timestamp"]),
                "sequential_id": _long(obj["sequential_id"]),
                "msg_partition": r["msg_partition"],
                "msg_offset": r["msg_offset"],
                "arrival_ms": r["msg_ts_ms"],
            }
            if not (math.isfinite(t["trade_price"]) and math.isfinite(t["trade_volume"])):
                reason = "non_finite"
            else:
                trades.append(t)
        if reason is not None:
            rejects.append((key, reason))
    return trades, rejects


def read_feed(spark, folder):
    """Trades and rejects of a whole feed table."""
    raw = spark.read.parquet(f"{folder}/trade_messages.parquet")
    rows = raw.selectExpr("msg_partition", "msg_offset", "unix_millis(msg_ts) as msg_ts_ms", "value").collect()
    return decode([{**r.asDict(), "value": None if r.value is None else bytes(r.value)} for r in rows])


def arrival_key(t):
    return (t["arrival_ms"], t["msg_partition"], t["msg_offset"])


def watermarks(trades, delay_ms):
    """{(partition, offset): watermark or None} in arrival order."""
    out = {}
    best = None
    for t in sorted(trades, key=arrival_key):
        out[(t["msg_partition"], t["msg_offset"])] = None if best is None else best - delay_ms
        best = t["trade_timestamp"] if best is None else max(best, t["trade_timestamp"])
    return out


def ttl_dedup(trades, ttl_ms):
    by_key = defaultdict(list)
    for t in trades:
        by_key[(t["code"], t["sequential_id"])].append(t)
    kept = []
    for group in by_key.values():
        last = None
        for t in sorted(group, key=arrival_key):
            if last is None or t["arrival_ms"] >= last + ttl_ms:
                kept.append(t)
                last = t["arrival_ms"]
    return kept


def window_totals(kept, wm, size_ms, slide_ms, lateness=True):
    """{(window_start, code): [volume, amount, count]}"""
    totals = defaultdict(lambda: [0.0, 0.0, 0])
    for t in kept:
        ts = t["trade_timestamp"]
        b = ts - (ts % slide_ms)
        for j in range(size_ms // slide_ms):
            start = b - j * slide_ms
            end = start + size_ms
            w = wm[(t["msg_partition"], t["msg_offset"])]
            if lateness and w is not None and w >= end:
                continue
            acc = totals[(start, t["code"])]
            amount = t["trade_price"] * t["trade_volume"]
            acc[0] += t["trade_volume"]
            acc[1] += amount if t["ask_bid"] == "BID" else -amount
            acc[2] += 1
    return totals


def anchored_ranks(metrics_desc, eps=1e-9):
    ranks, rank, anchor = [], 0, None
    for m in metrics_desc:
        if anchor is None or abs(m - anchor) > eps:
            rank += 1
            anchor = m
        ranks.append(rank)
    return ranks


def rank_windows(rows, top_n=None, eps=1e-9):
    """rows: (window_start, code, metric, payload...).  Returns
    {(window_start, code): (position, rank)} for kept rows."""
    by_w = defaultdict(list)
    for r in rows:
        by_w[r[0]].append(r)
    out = {}
    for w, group in by_w.items():
        group.sort(key=lambda r: (-r[2], r[1].encode("utf-8")))
        ranks = anchored_ranks([r[2] for r in group], eps)
        for pos, (r, rk) in enumerate(zip(group, ranks), start=1):
            if top_n is None or rk <= top_n:
                out[(w, r[1])] = (pos, rk)
    return out
