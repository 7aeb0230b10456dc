"""Dashboard replay on hand-made posts (made up for the test, not real rankings)."""

from __future__ import annotations

import json

import pytest

from tickflow.operators import dashboard


def _body(ws, we, entries):
    return json.dumps({"windowStart": ws, "windowEnd": we, "entries": entries})


def _entry(rank, code, volume=1.0, amount=2.0, metric=2.0, count=1, we=300):
    return {"rank": rank, "code": code, "volume": volume, "amount": amount, "metric": metric, "count": count,
            "windowEnd": we}


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        (1, 1_000, _body(0, 300, [_entry(1, "KRW-A", volume=0.125, amount=2.5, metric=0.3125), _entry(2, "KRW-B")])),
        (2, 2_000, '{"windowStart":60,"windowEnd":360,"entries":[{"rank":1,"cod'),   # truncated: ignored
        (3, 3_000, _body(60, "360", [{"rank": 1, "code": "KRW-C", "sumTradeVolume": 5.0}])),
        (4, 4_000, "[]"),                                                            # empties the state
        (5, 5_000, _body(120, 420, [_entry(1, "KRW-D"), _entry(2, "KRW-E"), _entry(3, "KRW-F"), _entry(4, "KRW-G")])),
        (6, 6_000, _body(120, 420, [_entry(1, "KRW-D"), _entry(2, "KRW-E"), _entry(3, "KRW-F"), _entry(4, "KRW-G")])),
        (7, 7_000, _body(60, 360, [_entry(1, "KRW-H", volume=2.675, amount=-0.5, metric=-1.3375)])),
    ]
    return spark.createDataFrame(
        [(pid, ts, "application/json", body) for pid, ts, body in rows],
        "post_id bigint, ts bigint, content_type string, body string",
    ).selectExpr("post_id", "timestamp_millis(ts) as received_at", "content_type", "body")


def test_states_after_each_post(posts):
    got = {r.post_id: (r.accepted, r.window_end, r.entry_count, r.went_back)
           for r in dashboard.states_after_posts(posts).collect()}
    assert got == {
        1: (True, 300, 2, False),
        2: (False, 300, 2, False),
        3: (True, 360, 1, False),
        4: (True, 0, 0, True),
        5: (True, 420, 4, False),
        6: (True, 420, 4, False),
        7: (True, 360, 1, True),
    }


def test_latest_is_last_received(posts):
    r = dashboard.latest_state(posts).first()
    assert (r.window_start, r.window_end) == (60, 360)
    assert [(e.rank, e.code, e.volume) for e in r.entries] == [(1, "KRW-H", 2.675)]


def test_renamed_fields_are_null(spark, posts):
    third = posts.where("post_id <= 3")
    r = dashboard.latest_state(third).first()
    assert r.window_end == 360
    assert (r.entries[0]["code"], r.entries[0]["volume"], r.entries[0]["count"]) == ("KRW-C", None, None)


def test_validation(posts):
    got = {r.post_id: (r.status, r.repeated) for r in dashboard.validate_posts(posts).collect()}
    assert got == {
        1: ("ok", False),
        2: ("not_json", False),
        3: ("bad_window", False),
        4: ("not_object", False),
        5: ("ok", False),
        6: ("ok", True),
        7: ("ok", False),
    }


def test_empty_before_any_post(spark):
    empty = spark.createDataFrame([], "post_id bigint, received_at timestamp, content_type string, body string")
    r = dashboard.latest_state(empty).first()
    assert (r.window_start, r.window_end, list(r.entries)) == (0, 0, [])


def test_text_after_the_body_and_fractional_bounds(spark):
    good = _body(60, 360, [_entry(1, "KRW-A")])
    bodies = [good, good + " junk", good + "]", good + "}", good + ", 1", good.replace("360", "360.0", 1), f"  {good}\n"]
    rows = [(i, i, "application/json", body) for i, body in enumerate(bodies)]
    posts = spark.createDataFrame(rows, "post_id bigint, ts bigint, content_type string, body string").selectExpr(
        "post_id", "timestamp_millis(ts) as received_at", "content_type", "body"
    )
    status = {r.post_id: r.status for r in dashboard.validate_posts(posts).collect()}
    assert [status[i] for i in range(7)] == ["ok", "not_json", "not_json", "not_json", "not_json", "bad_window", "ok"]
    accepted = {r.post_id: r.accepted for r in dashboard.states_after_posts(posts).collect()}
    assert [accepted[i] for i in range(7)] == [True, False, False, False, False, True, True]
