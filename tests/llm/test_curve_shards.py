import itertools
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.made import ODD, table
from tickflow.llm.curve_shards import curve_shards, hilbert_index, write_shards


def test_curve_visits_every_cell_by_unit_steps():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        index = hilbert_index(cells, bits)
        assert sorted(index.tolist()) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1)
        assert (steps == 1).all()


def test_shards_are_even_and_slots_gapless(spark):
    texts = [*ODD, *[f"text {i % 90} " + "y" * (i % 400) for i in range(700)], *["hot copy"] * 300]
    docs = table(spark, texts)
    rows = curve_shards(docs.union(docs.where("doc_id < 5")).repartition(9)).collect()
    assert len(rows) == len(texts) + 5
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(count))
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "rows", None)
    order = [r["curve"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert order == sorted(order)


def test_fewer_rows_than_shards(spark):
    assert curve_shards(table(spark, [])).count() == 0
    assert [r["slot"] for r in curve_shards(table(spark, ["a", None, "b"])).collect()] == [0, 0, 0]


def test_written_files_cover_few_sources(spark, tmp_path):
    docs = table(spark, [f"text {i}" * (1 + i % 50) for i in range(3000)])
    write_shards(docs, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 3000
    assert back.groupBy("shard").agg({"source": "min"}).count() == 16
    # Three sources: most shards hold one or two of them.
    kinds = back.select("shard", "source").distinct().groupBy("shard").count().collect()
    assert sum(r["count"] for r in kinds) < 16 * 2


def test_filter_on_one_of_many_sources_skips_most_files(spark, tmp_path):
    docs = table(spark, [f"text {i}" * (1 + i % 50) for i in range(8000)])
    # A third of all rows come from one source, the rest from a thousand.
    name = F.when(F.col("doc_id") % 3 == 0, "site-0500").otherwise(F.format_string("site-%04d", F.col("doc_id") * 7 % 1000))
    write_shards(docs.withColumn("source", name), str(tmp_path / "out"))
    files = spark.read.parquet(str(tmp_path / "out")).groupBy(F.input_file_name()).agg(F.min("source"), F.max("source")).collect()
    assert len(files) >= 16
    for source in ("site-0003", "site-0250", "site-0777"):
        assert sum(low <= source <= high for _, low, high in files) <= len(files) / 2, source


def test_shards_equal_a_plain_sort(spark):
    docs = table(spark, [*ODD, *[f"text {i % 70}" for i in range(400)]])
    rows = curve_shards(docs).collect()
    ordered = sorted(rows, key=lambda r: (r["curve"], r["text_crc32"], r["doc_id"]))
    assert [r["shard"] for r in ordered] == [k * 16 // len(rows) for k in range(len(rows))]
