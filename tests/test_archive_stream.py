"""The archive as a stream source, and the dedup by the processing clock, on small made-up trades."""

from __future__ import annotations

import time

import pytest
from conftest import records_df, trade_json

from tickflow.functions.decode import decode
from tickflow.plans.streams import NO_EMPTY_BATCHES, append_to_table, read_all, session_settings
from tickflow.sources import archive
from tickflow.sources.archive import READ_ROWS, ArchiveReader, archive_stream, arrival_span
from tickflow.sources.stream import RECORD_SCHEMA, replay_stream
from tickflow.streaming.clock_dedup import STATE_STORE, clock_dedup


def add(spark, path, rows):
    records_df(spark, [(0, n, at, b"%d" % n) for n, at in rows]).write.mode("append").parquet(path)


def test_one_query_reads_an_archive_step_by_step(spark, tmp_path):
    path, table = str(tmp_path / "archive"), str(tmp_path / "table")
    add(spark, path, [(n, 1_000_000 - 700 * n) for n in range(20)])
    span = arrival_span(spark.read.parquet(path))
    assert span == (986_700, 1_000_001)
    writer = archive_stream(spark, path, span, step_ms=5_000).writeStream.format("parquet").option("path", table)
    query = writer.option("checkpointLocation", str(tmp_path / "offsets")).trigger(processingTime="0 seconds").start()
    read_all(query)
    batches = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert sum(batches) == 20 and len(batches) == 3
    assert sorted(r.msg_offset for r in spark.read.parquet(table).collect()) == list(range(20))


@pytest.mark.parametrize("starting,want", [("earliest", [0, 1, 2]), ("latest", [1, 2])])
def test_a_later_run_reads_only_what_arrived_since(spark, tmp_path, starting, want):
    path, table, offsets = (str(tmp_path / n) for n in ("archive", "table", "offsets"))
    for n in range(3):
        add(spark, path, [(n, 1_000 * n)])
        span = arrival_span(spark.read.parquet(path))
        append_to_table(archive_stream(spark, path, span, starting), table, offsets)
    assert sorted(r.msg_offset for r in spark.read.schema("msg_offset long").parquet(table).collect()) == want


def test_a_large_row_group_is_read_in_small_pieces(spark, tmp_path):
    path, rows = str(tmp_path / "archive"), 3 * READ_ROWS
    add(spark, path, [(n, n) for n in range(rows)])
    options = {"path": path, "time_column": "msg_ts", "first_ms": "5", "until_ms": str(rows - 5), "starting": "earliest"}
    reader = ArchiveReader(options, RECORD_SCHEMA)
    pieces = [b for p in reader.partitions(reader.initialOffset(), reader.latestOffset()) for b in reader.read(p)]
    assert max(len(b) for b in pieces) <= READ_ROWS
    assert sorted(n for b in pieces for n in b.column("msg_offset").to_pylist()) == list(range(5, rows - 5))


@pytest.mark.parametrize("rows", [7, 25, 40])
def test_tasks_share_a_row_group_without_gaps_or_repeats(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(archive, "READ_ROWS", 10)
    monkeypatch.setattr(archive, "TASK_ROWS", rows)
    path = str(tmp_path / "archive")
    records_df(spark, [(0, n, n, b"%d" % n) for n in range(100)]).coalesce(1).write.parquet(path)
    options = {"path": path, "time_column": "msg_ts", "first_ms": "5", "until_ms": "95", "starting": "earliest"}
    reader = archive.ArchiveReader(options, RECORD_SCHEMA)
    tasks = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(tasks) == -(-100 // rows)
    assert [n for t in tasks for b in reader.read(t) for n in b.column("msg_offset").to_pylist()] == list(range(5, 95))


def test_clock_retention_expires_is_not_extended_and_survives_restarts(spark, tmp_path):
    spool, table, offsets = (str(tmp_path / n) for n in ("spool", "table", "offsets"))

    def copy(n: int) -> None:
        records_df(spark, [(0, n, n, trade_json(seq=1))]).write.mode("append").parquet(spool)
        append_to_table(clock_dedup(decode(replay_stream(spark, spool)), 20_000), table, offsets)

    with session_settings(spark, STATE_STORE | NO_EMPTY_BATCHES):
        copy(0)
        kept_by = time.monotonic()
        copy(1)
        assert time.monotonic() - kept_by < 20
        time.sleep(max(0, kept_by + 20.5 - time.monotonic()))
        copy(2)
    assert sorted(r.msg_offset for r in spark.read.parquet(table).collect()) == [0, 2]


def test_trades_of_one_state_group_are_told_apart(spark, tmp_path):
    spool, table, offsets = (str(tmp_path / n) for n in ("spool", "table", "offsets"))
    big = 2**62
    runs = [[("A", big), ("B", big), ("A", big + 1), ("A", big)], [("B", big), ("B", big + 1), ("A", big + 1), ("B", big + 1)]]
    with session_settings(spark, STATE_STORE | NO_EMPTY_BATCHES):
        for n, run in enumerate(runs):
            records = [(0, 4 * n + k, 4 * n + k, trade_json(code=code, seq=seq)) for k, (code, seq) in enumerate(run)]
            records_df(spark, records).write.mode("append").parquet(spool)
            append_to_table(clock_dedup(decode(replay_stream(spark, spool)), groups=1), table, offsets)
    assert sorted(r.msg_offset for r in spark.read.parquet(table).collect()) == [0, 1, 2, 5]
