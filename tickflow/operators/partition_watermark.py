"""The watermark of a consumer that follows each topic partition on its own.

It is the least, over all partitions of the topic, of the greatest event time that the
partition has delivered, minus a delay.  A partition that lags or falls silent holds it
back, and until every partition has delivered a trade there is none.

Replaying it needs the maxima of all partitions at every arrival.  One scan carries them,
whatever their number: rows are scanned within their second, and each second starts from
the maxima that a scan of the seconds' own maxima left, within their minute.  Only the
table of minutes is scanned whole; its size is set by the time span and the partitions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickflow.operators.eventtime import behind

# Executors get the scans with the job and need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SECOND_MS, MINUTE_MS = 1_000, 60_000
MAXIMA = "bucket long, msg_partition int, top long"


def _snapshots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by (span, bucket): every partition's maximum before each bucket of its span.

    Rows without a bucket hold the maxima that a span starts from.
    """
    span, bucket, tops = None, None, {}
    for batch in batches:
        out = []
        for row_span, row_bucket, partition, top in zip(*(c.to_pylist() for c in batch.columns)):
            if row_span != span:
                span, bucket, tops = row_span, None, {}
            if row_bucket != bucket:
                bucket = row_bucket
                out += [(bucket, p, t) for p, t in tops.items()]
            tops[partition] = max(top, tops.get(partition, top))
        columns = list(zip(*out)) or [(), (), ()]
        kinds = (pa.int64(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "msg_partition", "top"])


def _maxima_before(tops: DataFrame, widths: Sequence[int], start: DataFrame | None) -> DataFrame:
    """For each bucket of ``tops`` (bucket, msg_partition, top): every partition's maximum before it.

    ``widths``: how many buckets make one of the next coarser level, and so on.
    ``start``: maxima (msg_partition, top) from before the first bucket.
    """
    if widths:
        span = F.floor(F.col("bucket") / F.lit(widths[0]))
        coarser = tops.groupBy(span.alias("bucket"), "msg_partition").agg(F.max("top").alias("top"))
        seeds = _maxima_before(coarser, widths[1:], start).withColumnRenamed("bucket", "span")
    else:
        span, seeds = F.lit(0).cast("long"), None if start is None else start.withColumn("span", F.lit(0).cast("long"))
    rows = tops.select(span.alias("span"), "bucket", "msg_partition", "top")
    if seeds is not None:
        rows = rows.unionByName(seeds.withColumn("bucket", F.lit(None).cast("long")))
    return rows.repartition("span").sortWithinPartitions("span", F.col("bucket").asc_nulls_first()).mapInArrow(_snapshots, MAXIMA)


def _watermarks(partitions: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the watermark to trades sorted by (second, arrival); rows without an arrival hold maxima."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        second, tops, low = None, {}, None
        for batch in batches:
            found = []
            names = ("_second", "arrival_ms", "msg_partition", "trade_timestamp")
            for row_second, arrival, partition, time in zip(*(batch.column(n).to_pylist() for n in names)):
                if row_second != second:
                    second, tops, low = row_second, {}, None
                if arrival is not None:
                    found.append(low)
                before = tops.get(partition)
                if before is None or time > before:
                    tops[partition] = time
                    if len(tops) == partitions and (low is None or before == low):
                        low = min(tops.values())
            trades = batch.filter(pc.is_valid(batch.column("arrival_ms"))).drop_columns("_second")
            yield trades.append_column("_low", pa.array(found, pa.int64()))

    return scan


def with_partition_min_watermark(
    trades: DataFrame,
    delay_ms: int,
    partitions: int | None = None,
    start: DataFrame | None = None,
    col: str = "watermark_ms",
) -> DataFrame:
    """Add the per-partition consumer's watermark in force when each trade arrived.

    Arrival order is (arrival_ms, msg_partition, msg_offset); a trade does not see itself,
    copies count.  ``partitions`` is the number of the topic's partitions (default: those
    that have trades).  ``start``: maxima (msg_partition, top) of trades that arrived before.
    """
    if partitions is None:
        partitions = trades.select("msg_partition").distinct().count()
    second = F.floor(F.col("arrival_ms") / F.lit(SECOND_MS))
    tops = trades.groupBy(second.alias("bucket"), "msg_partition").agg(F.max("trade_timestamp").alias("top"))
    seeds = _maxima_before(tops, (MINUTE_MS // SECOND_MS,), start)
    seeds = seeds.select(F.col("bucket").alias("_second"), "msg_partition", F.col("top").alias("trade_timestamp"))
    rows = trades.withColumn("_second", second).unionByName(seeds, allowMissingColumns=True)
    order = ("_second", F.col("arrival_ms").asc_nulls_first(), "msg_partition", "msg_offset")
    schema = StructType([*[StructField(f.name, f.dataType) for f in trades.schema], StructField("_low", LongType())])
    scanned = rows.select(*trades.columns, "_second").repartition("_second").sortWithinPartitions(*order)
    return scanned.mapInArrow(_watermarks(partitions), schema).withColumn(col, behind(F.col("_low"), delay_ms)).drop("_low")


def partition_min_close(trades: DataFrame, delay_ms: int, partitions: int) -> Column:
    """The watermark after all of ``trades`` as a scalar subquery column; null while a partition has none."""
    tops = trades.groupBy("msg_partition").agg(F.max("trade_timestamp").alias("top"))
    low = F.when(F.count("*") == partitions, F.min("top"))
    return tops.select(behind(low, delay_ms)).scalar()
