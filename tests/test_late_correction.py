"""The daily correction may stop between any two writes and be repeated."""

from __future__ import annotations

import pytest
from conftest import records_df, trade_json
from pyspark.sql.readwriter import DataFrameWriter

from tickflow.plans.jobs import correct_late_volume

HOUR = 3_600_000
STORE = "day date, code string, version int, sum_trade_volume double, sum_trade_amount double, trade_count bigint, written_at timestamp"


def _run(spark, folder, stop_at=None):
    """One correction over made-up records, stopped before its ``stop_at``-th write."""
    trades = [(HOUR, 1), (3 * HOUR, 2), (HOUR + 5, 3), (HOUR + 9, 4)]
    records = records_df(
        spark, [(0, i, 4 * HOUR + i, trade_json(ts=ts, seq=seq, price=10.0, volume=2.0)) for i, (ts, seq) in enumerate(trades)]
    )
    write, calls = DataFrameWriter.parquet, []

    def counted(self, path, *args, **kwargs):
        calls.append(path)
        if len(calls) == stop_at:
            raise InterruptedError(path)
        return write(self, path, *args, **kwargs)

    DataFrameWriter.parquet = counted
    try:
        correct_late_volume(records, f"{folder}/store", f"{folder}/late")
    finally:
        DataFrameWriter.parquet = write
    return len(calls)


def _state(spark, folder):
    store = spark.read.parquet(f"{folder}/store").drop("written_at").collect()
    return sorted(map(tuple, store)), spark.read.parquet(f"{folder}/late").count()


def _store(spark, folder):
    one = spark.sql("select date'1970-01-01', 'KRW-BTC', 1, 2D, 20D, 1L, timestamp'1970-01-02 00:00:00'")
    one.toDF(*[c.split()[0] for c in STORE.split(", ")]).write.parquet(f"{folder}/store")


def test_stopped_and_repeated_runs_end_like_one(spark, tmp_path):
    clean = str(tmp_path / "clean")
    _store(spark, clean)
    writes = _run(spark, clean)
    want = _state(spark, clean)
    assert want[1] == 2 and want[0][-1][2:] == (2, 6.0, 60.0, 3)
    _run(spark, clean)
    assert _state(spark, clean) == want
    for stop_at in range(1, writes + 1):
        folder = str(tmp_path / f"stopped-{stop_at}")
        _store(spark, folder)
        with pytest.raises(InterruptedError):
            _run(spark, folder, stop_at)
        _run(spark, folder)
        assert _state(spark, folder) == want, stop_at
