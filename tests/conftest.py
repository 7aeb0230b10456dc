from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    os.environ.setdefault("PYTHONPATH", ROOT)
    scratch = tempfile.mkdtemp(prefix="tickflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return base


def records_df(spark, rows):
    """Raw topic records from (partition, offset, arrival_ms, value-bytes-or-None)."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(
        [(p, o, ts, None, v) for p, o, ts, v in rows],
        "msg_partition int, msg_offset bigint, ts_ms bigint, msg_key binary, value binary",
    )
    return df.select(
        "msg_partition", "msg_offset", F.timestamp_millis("ts_ms").alias("msg_ts"), "msg_key", "value"
    )


def trade_json(code="KRW-BTC", price=100.0, volume=1.5, side="BID", ts=1000, seq=1, **extra) -> bytes:
    """A made-up trade record for tests (not real market data)."""
    import json

    body = {
        "type": "trade",
        "code": code,
        "trade_price": price,
        "trade_volume": volume,
        "ask_bid": side,
        "trade_timestamp": ts,
        "sequential_id": seq,
    }
    body.update(extra)
    return json.dumps(body).encode()
