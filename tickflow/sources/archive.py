"""An archive replayed as a stream in order of arrival, straight from its Parquet files.

The source keeps its own offsets: the arrival time up to which records were handed out.
A micro-batch reads the row groups that hold its arrival range, in parallel, and nothing
is copied.  Files are read with pyarrow, so their store must be one that it can open; an
archive that only Spark can read is streamed with ``replay_stream`` instead.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tickflow.sources.stream import RECORD_SCHEMA

# Executors get the source with the job and need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "arrival_archive"
# Rows and bytes that a task reads at a time.
READ_ROWS = 10_000
READ_BYTES = 1 << 20
# Larger row groups are shared among several tasks, as decoding costs far more than reading.
TASK_ROWS = 250_000


def _at(ms: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms)


class ArchiveReader(DataSourceStreamReader):
    """Offsets are {"before_ms": records that arrived earlier were read, "begun": 0 or 1}."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self.path, self.time = options["path"], options["time_column"]
        self.types = {field.name: field.dataType.simpleString() for field in schema}
        self.until = int(options["until_ms"])
        self.step = int(options["step_ms"]) if options.get("step_ms") else None
        self.begin = int(options["first_ms"]) if options["starting"] == "earliest" else self.until
        self.reached = self.begin

    def initialOffset(self) -> dict:
        return {"before_ms": self.begin, "begun": 0}

    def latestOffset(self) -> dict:
        # "begun" makes a first batch even if it is empty, so that the start is checkpointed.
        self.reached = self.until if self.step is None else min(self.until, self.reached + self.step)
        return {"before_ms": self.reached, "begun": 1}

    def _dataset(self):
        import pyarrow.dataset as ds

        return ds.dataset(self._location(), format="parquet")

    def _location(self) -> str:
        return self.path.removeprefix("file://").removeprefix("file:")

    def _filesystem(self):
        from pyarrow import fs

        location = self._location()
        return fs.FileSystem.from_uri(location)[0] if "://" in location else fs.LocalFileSystem()

    def _arrived(self, columns, start: int, end: int):
        import pyarrow as pa
        import pyarrow.compute as pc

        kind = columns.field(self.time).type
        low, high = (pa.scalar(_at(ms), pa.timestamp("us", "UTC")).cast(kind) for ms in (start, end))
        return (pc.field(self.time) >= low) & (pc.field(self.time) < high)

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        low, high = start["before_ms"], end["before_ms"]
        if high <= low:
            return []
        dataset = self._dataset()
        arrived = self._arrived(dataset.schema, low, high)
        return [
            InputPartition((piece.path, group.id, first, low, high))
            for file in dataset.get_fragments(arrived)
            for piece in file.split_by_row_group(arrived)
            for group in piece.row_groups
            for first in range(0, group.num_rows, TASK_ROWS)
        ]

    def read(self, partition: InputPartition) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        path, group, first, low, high = partition.value
        kinds = {"int": pa.int32(), "bigint": pa.int64(), "timestamp": pa.timestamp("us", "UTC"), "binary": pa.binary(), "string": pa.string()}
        # Nothing is read ahead, so a task holds a few pages of a row group, however large that is.
        with self._filesystem().open_input_file(path) as source:
            file = pq.ParquetFile(source, pre_buffer=False, buffer_size=READ_BYTES)
            arrived = self._arrived(file.schema_arrow, low, high)
            end = 0
            for batch in file.iter_batches(READ_ROWS, row_groups=[group], columns=list(self.types), use_threads=False):
                start, end = end, end + len(batch)
                if end <= first:
                    continue
                if start >= first + TASK_ROWS:
                    break
                batch = batch.slice(max(0, first - start), max(0, first + TASK_ROWS - max(start, first))).filter(arrived)
                held = set(batch.schema.names)
                columns = [batch.column(n).cast(kinds[t]) if n in held else pa.nulls(len(batch), kinds[t]) for n, t in self.types.items()]
                if batch.num_rows:
                    yield pa.RecordBatch.from_arrays(columns, list(self.types))


class ArrivalArchive(DataSource):
    """``spark.readStream.format("arrival_archive").schema(...)``; see ``archive_stream``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamReader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options, schema)


def arrival_span(records: DataFrame, time_column: str = "msg_ts") -> tuple[int, int]:
    """First arrival of the archive, and the millisecond after its last (0, 0 if it is empty)."""
    first, last = records.agg(F.min(F.unix_millis(time_column)), F.max(F.unix_millis(time_column))).first()
    return (0, 0) if first is None else (first, last + 1)


def archive_stream(
    spark: SparkSession,
    path: str,
    span: tuple[int, int],
    starting: str = "earliest",
    step_ms: int | None = None,
    schema: StructType = RECORD_SCHEMA,
    time_column: str = "msg_ts",
) -> DataFrame:
    """Stream the rows of a Parquet archive that arrived within ``span``, in arrival order.

    ``schema`` may hold integer, timestamp, string and binary columns, among them
    ``time_column``, the time of arrival.  By default these are raw topic records.

    ``starting`` "earliest" reads all; anything else only records that arrive after the end
    of the first run's span.  With ``step_ms`` each micro-batch advances by that much arrival
    time; without, one takes all that is left.  A run that takes over a checkpoint goes on
    where the last one ended and has no ``step_ms``.
    """
    spark.dataSource.register(ArrivalArchive)
    options = {"path": path, "first_ms": span[0], "until_ms": span[1], "starting": starting, "step_ms": step_ms or "", "time_column": time_column}
    return spark.readStream.format(FORMAT).schema(schema).options(**options).load()
