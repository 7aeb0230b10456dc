"""Streaming jobs replayed over the sf0.001 feed must end with exactly the batch results."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tickflow.plans import reports, streams


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, key):
    out = {}
    for r in df.collect():
        d = r.asDict()
        k = tuple(d[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = d
    return out


def _same(a, b, key):
    ra, rb = _rows(a, key), _rows(b, key)
    assert set(ra) == set(rb)
    for k in ra:
        for c, v in ra[k].items():
            w = rb[k][c]
            if isinstance(v, float) and isinstance(w, float):
                assert math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-9), (k, c, v, w)
            else:
                assert v == w, (k, c, v, w)


def test_stream_ranking_equals_batch(spark, folder):
    _same(streams.stream_aligned_ranking(spark, folder), reports.aligned_ranking(spark, folder), ["window_start", "code"])


def test_restarted_stream_equals_batch(spark, folder):
    _same(
        streams.stream_aligned_ranking_restarted(spark, folder),
        reports.aligned_ranking(spark, folder),
        ["window_start", "code"],
    )


def test_stream_lines_equal_batch(spark, folder):
    _same(streams.stream_rewindowed_lines(spark, folder), reports.rewindowed_job_lines(spark, folder), ["window_start"])


def test_stream_text_output_holds_each_line_once(spark, folder):
    job = streams.run_trade_job(spark, folder, ("lines",), name="lines-text")
    text = [r.value for r in spark.read.text(job.output_path("lines_text")).collect()]
    table = [r.line for r in job.read_output(spark, "lines").collect()]
    assert sorted(text) == sorted(table) and len(set(text)) == len(text)


def test_stream_dedup_equals_batch(spark, folder):
    _same(streams.stream_dedup(spark, folder), reports.retention_dedup(spark, folder), ["msg_partition", "msg_offset"])


def test_stream_late_trades_equal_batch(spark, folder):
    batch = reports.late_trades(spark, folder).where(F.col("fully_late"))
    _same(streams.stream_late_trades(spark, folder), batch, ["msg_partition", "msg_offset"])


def test_stream_scores_equal_batch(spark, folder):
    _same(streams.stream_provisional_scores(spark, folder), reports.provisional_scores(spark, folder), ["minute_start", "code"])


def test_stream_landing_equals_decode(spark, folder):
    landed = streams.stream_landed_trades(spark, folder).drop("day")
    _same(landed, reports.decoded_trades(spark, folder), ["msg_partition", "msg_offset"])


def test_stream_source_reads_every_record_once(spark, folder):
    got = streams.stream_source_records(spark, folder)
    want = spark.read.parquet(os.path.join(folder, "trade_messages.parquet")).dropDuplicates(["msg_partition", "msg_offset"])
    assert got.count() == want.count()
    assert streams.stream_source_records(spark, folder, starting="latest").count() == 0


def test_stream_with_partition_watermark_equals_batch(spark, folder):
    _same(
        streams.stream_partition_watermark_ranking(spark, folder),
        reports.partition_watermark_ranking(spark, folder),
        ["window_start", "code"],
    )
