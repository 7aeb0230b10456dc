"""State, start position and topic output of the streaming job, on small made-up trades."""

from __future__ import annotations

import json
import os

from conftest import records_df, trade_json
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tickflow.operators.dedup import ttl_dedup
from tickflow.plans.streams import append_to_table
from tickflow.sources.stream import replay_stream, skipped, write_topic
from tickflow.streaming import trade_job
from tickflow.streaming.trade_job import TradeStreamJob

MINUTE = 60_000


def test_state_holds_only_live_keys_and_panes(spark, tmp_path):
    spool = str(tmp_path / "spool")
    job = TradeStreamJob(str(tmp_path / "out"), str(tmp_path / "checkpoint"), outputs=("rankings", "scores"))
    for n in range(5):
        at = n * 20 * MINUTE
        records_df(spark, [(0, n, at, trade_json(seq=n, ts=at))]).write.mode("append").parquet(spool)
        job.start(replay_stream(spark, spool)).awaitTermination()
    for name in ("dedup", "panes", "progress"):
        assert sorted(os.listdir(os.path.join(job.state_dir, name))) == ["batch_id=3", "batch_id=4"], name
    last = {n: spark.read.parquet(os.path.join(job.state_dir, n, "batch_id=4")) for n in ("dedup", "panes")}
    assert [r.sequential_id for r in last["dedup"].collect()] == [4]
    # The windows of minute 60 fired in the last batch, so its pane was still needed there.
    assert sorted(r.pane_start for r in last["panes"].collect()) == [60 * MINUTE, 80 * MINUTE]
    assert job.read_output(spark, "scores").count() == 5


def test_repeated_batch_adds_nothing_to_the_scores(spark, tmp_path):
    job = TradeStreamJob(str(tmp_path / "out"), str(tmp_path / "checkpoint"), outputs=("scores",))
    batches = [records_df(spark, [(0, n, n, trade_json(seq=n, ts=n, volume=2.0))]) for n in range(2)]
    for batch_id in (0, 1, 1):
        job.process_batch(batches[batch_id], batch_id)
    assert [(r.trade_count, r.sum_trade_volume) for r in job.read_output(spark, "scores").collect()] == [(2, 4.0)]


def test_merged_scores_stay_the_same(spark, tmp_path):
    job = TradeStreamJob(str(tmp_path / "out"), str(tmp_path / "checkpoint"), outputs=("scores",))
    assert job.scores(spark).count() == job.merge_scores(spark) == 0
    for n in range(5):
        trades = [(0, 2 * n + k, n, trade_json(seq=2 * n + k, ts=k * n * MINUTE, volume=0.1)) for k in range(2)]
        job.process_batch(records_df(spark, trades), n)
        before = sorted(job.scores(spark).collect())
        # The last batch stays as it is, so that it can be repeated.
        assert job.merge_scores(spark) == (n > 0)
        job.process_batch(records_df(spark, trades), n)
        assert sorted(job.scores(spark).collect()) == before
    assert [(r.minute_start, r.trade_count) for r in before] == [(0, 6), *((n * MINUTE, 1) for n in range(1, 5))]
    assert before[0].sum_trade_volume == 0.6


def test_latest_start_reads_only_later_records(spark, tmp_path):
    spool, table, checkpoint = (str(tmp_path / n) for n in ("spool", "table", "checkpoint"))
    records_df(spark, [(0, 1, 1, b"old")]).write.parquet(spool)
    append_to_table(skipped(replay_stream(spark, spool)), table, checkpoint)
    for offset in (2, 3):
        records_df(spark, [(0, offset, offset, b"new")]).write.mode("append").parquet(spool)
        append_to_table(replay_stream(spark, spool), table, checkpoint)
    assert sorted(r.msg_offset for r in spark.read.parquet(table).collect()) == [2, 3]


def test_topic_records_carry_key_value_and_options(spark, tmp_path):
    """Without a broker: a stand-in connector writes what it is given to a file."""

    class ToFile(DataSource):
        @classmethod
        def name(cls):
            return "to_file"

        def writer(self, schema, overwrite):
            return FileWriter(dict(self.options), schema.simpleString())

    class FileWriter(DataSourceWriter):
        def __init__(self, options, schema):
            self.options, self.schema = options, schema

        def write(self, iterator):
            rows = [[bytes(r.key).decode(), bytes(r.value).decode()] for r in iterator]
            if rows:
                with open(self.options["file"], "w") as out:
                    json.dump([self.options["topic"], self.schema, rows], out)
            return WriterCommitMessage()

    spark.dataSource.register(ToFile)
    target = tmp_path / "topic.json"
    records = spark.createDataFrame([("300000", '{"entries":[]}')], "key string, value string").coalesce(1)
    write_topic(records, {"topic": "rankings", "file": str(target)}, connector="to_file")
    assert json.loads(target.read_text()) == ["rankings", "struct<key:binary,value:binary>", [["300000", '{"entries":[]}']]]


def test_dedup_reads_cached_watermarks_and_the_decoded_trades_are_handed_on(spark, tmp_path, monkeypatch):
    cached, seen = [], []

    def watched(trades, ttl_ms):
        cached.append(trades.storageLevel.useMemory)
        return ttl_dedup(trades, ttl_ms)

    monkeypatch.setattr(trade_job, "ttl_dedup", watched)
    job = TradeStreamJob(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    for n in range(2):
        records = records_df(spark, [(0, n, n, trade_json(seq=1, ts=n)), (1, n, n, b"no trade")])
        job.process_batch(records, n, lambda trades: seen.append([r.trade_timestamp for r in trades.collect()]))
    assert cached == [True, True] and seen == [[0], [1]]
