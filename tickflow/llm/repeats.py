"""Passages that occur more than once in a corpus, found on an enhanced suffix array.

Every window of ``min_bytes`` bytes belongs to the smallest hash among the short runs of
bytes inside it.  Neighbouring windows mostly share that hash, so a text falls into a few
segments, and equal windows always meet under the same hash.  Segments whose hash occurs
once hold no repeat and drop out; identical segments count as one.  For the rest:

* the windows under one hash form a suffix array, ordered by what follows, with the
  lengths of the common prefixes of neighbours;
* a stack scan turns these into the tree of common-prefix intervals;
* an interval whose members are preceded by different bytes, or stand at the start of a
  segment, can't be extended to the left: it is a maximal repeat, and all of its members
  are occurrences.

A repeat longer than a segment comes as overlapping groups; together they cover it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.text import _BASE, mix, text_chunks
from tickflow.params import new_work_dir

# A run of one hash (as in "xxxx...") is cut into segments of so many windows.
LONGEST = 512
SLICE = 1 << 20
SCAN_BYTES = 4 << 20
# Distinct segments under one hash that one task scans; windows of fuller ones are counted one by one.
CROWD = 50_000


class RangeHasher:
    """64-bit hashes of any byte ranges of an array, as differences of prefix sums."""

    def __init__(self, n: int):
        self.powers, self.inverses = (np.full(n, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        for steps in (self.powers, self.inverses):
            steps[:1] = 1
            np.cumprod(steps, dtype=np.uint64, out=steps)

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


def least_hashes(data: np.ndarray, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``size`` bytes: the least hash of its runs of ``width`` bytes, and where it first stands.

    ``width`` is a power of two.  Runs are compared by the upper part of their hash.
    """
    runs, step = data.astype(np.uint64) + np.uint64(1), 1
    while step < width:
        runs = runs[:-step] * np.uint64(pow(_BASE, step, 1 << 64)) + runs[step:]
        step *= 2
    runs = mix(runs)
    places = np.uint64((1 << 22) - 1)
    least = (runs & ~places) | np.arange(len(runs), dtype=np.uint64)
    count, step = size - width + 1, 1
    while step * 2 <= count:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if count > step:
        least = np.minimum(least[: step - count], least[count - step :])
    first = (least & places).astype(np.int64)
    return runs[first], first


def cut_segments(data: np.ndarray, offsets: np.ndarray, size: int, width: int, hasher: RangeHasher):
    """Segments of the texts in ``data``: (row, start, windows, hash, content hash, holds its hash twice)."""
    if len(data) < size:
        return None
    least, first = least_hashes(data, size, width)
    lengths = np.diff(offsets)
    edge = np.zeros(len(data) + 2, np.int32)
    long = lengths >= size
    np.add.at(edge, offsets[:-1][long], 1)
    np.add.at(edge, offsets[1:][long] - size + 1, -1)
    inside = np.cumsum(edge)[: len(least)] > 0
    opens = inside.copy()
    opens[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    opens[offsets[:-1][long]] = True
    starts = np.flatnonzero(opens)
    if not len(starts):
        return None
    # A segment ends where the next one opens or where its text has no further window.
    row = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[row + 1] - size + 1)
    parts = -(-(ends - starts) // LONGEST)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + part * LONGEST
    ends, row = np.minimum(np.repeat(ends, parts), starts + LONGEST), np.repeat(row, parts)
    twice = first[starts] != first[ends - 1]
    return row, starts - offsets[row], ends - starts, least[starts], hasher.hashes(data, starts, ends - 1 + size), twice


def _segment_batches(size: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher(2 * SLICE + size)
        for batch in batches:
            for low, _, data, offsets in text_chunks(batch.column("text"), SLICE):
                # A text longer than a slice stands alone and is cut; slices overlap by a window less a byte.
                for at in range(0, max(len(data), 1), SLICE) if len(offsets) == 2 else (0,):
                    piece = data[at : at + SLICE + size - 1] if len(offsets) == 2 else data
                    found = cut_segments(piece, offsets if len(offsets) > 2 else np.array([0, len(piece)]), size, width, hasher)
                    if found is None:
                        continue
                    row, start, windows, least, content, twice = found
                    taken = pa.RecordBatch.from_arrays([batch.column("id"), batch.column("of")], ["id", "of"]).take(pa.array(row + low))
                    columns = (start + at).astype(np.int32), windows.astype(np.int32), least.view(np.int64), content.view(np.int64), twice
                    yield pa.RecordBatch.from_arrays(
                        [*taken.columns, *map(pa.array, columns)], ["id", "of", "start", "windows", "least", "content", "twice"]
                    )

    return run


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def prefix_intervals(lengths: list[int]) -> Iterator[tuple[int, int, int]]:
    """Stack scan: every (first, last, length) of neighbours with a common prefix, inner intervals first.

    ``lengths[i]`` is the common prefix of the sorted suffixes i and i + 1.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*lengths, 0]):
        first = i
        while stack and stack[-1][1] > length:
            first, inner = stack.pop()
            yield first, i, inner
        if length and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def maximal_repeats(texts: list[bytes], size: int) -> Iterator[tuple[int, int, int, bytes, bytes | None]]:
    """Occurrences of maximal repeats of at least ``size`` bytes: (text, start, length, repeat, enclosing repeat).

    Each occurrence is given once, under the longest maximal repeat that starts there; it
    also is one of the enclosing repeats.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    windows = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(texts)), windows)
    start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = bounds[text] + start
    hashes = RangeHasher(len(data) + 1).hashes(data, place, place + size)
    order = np.argsort(hashes)
    hashes = hashes[order]
    before = np.where(start > 0, data[place - 1].astype(np.int16), -1)[order]
    opens = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(order) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(opens, len(order)))
    if not len(opens):
        return
    # Windows that all follow the same byte belong to a repeat that starts further left.
    least, most = np.minimum.reduceat(before, opens), np.maximum.reduceat(before, opens)
    for low, count in zip(*(a[(sizes > 1) & ((least != most) | (least < 0))].tolist() for a in (opens, sizes))):
        members = sorted(
            (texts[t][s:], t, s, b)
            for t, s, b in zip(*(a.tolist() for a in (text[order[low : low + count]], start[order[low : low + count]], before[low : low + count])))
        )
        for (suffix, t, s, _), (length, outer) in left_diverse(members):
            yield t, s, length, suffix[:length], suffix[:outer] if outer else None


def left_diverse(members: list[tuple[bytes, int, int, int]]) -> Iterator[tuple[tuple[bytes, int, int, int], tuple[int, int]]]:
    """Each sorted suffix with the lengths of its longest maximal repeat and of the one around that (0 if none).

    A member is (suffix, text, start, byte before it or -1).
    """
    count = len(members)
    # The last member up to which all follow the same byte as this one.
    alike = list(range(count))
    for i in range(count - 2, -1, -1):
        if members[i][3] == members[i + 1][3] >= 0:
            alike[i] = alike[i + 1]
    groups: list[list[int]] = []
    waiting: list[int] = []
    deepest: list[int | None] = [None] * count
    free = list(range(count + 1))

    def next_free(i: int) -> int:
        while free[i] != i:
            free[i] = free[free[i]]
            i = free[i]
        return i

    for first, last, length in prefix_intervals([common_prefix(a[0], b[0]) for a, b in zip(members, members[1:])]):
        if alike[first] >= last:
            continue
        while waiting and groups[waiting[-1]][0] >= first:
            groups[waiting.pop()][2] = length
        waiting.append(len(groups))
        groups.append([first, length, 0])
        i = next_free(first)
        while i <= last:
            deepest[i], free[i] = waiting[-1], i + 1
            i = next_free(i)
    for member, group in zip(members, deepest):
        if group is not None:
            yield member, (groups[group][1], groups[group][2])


def _name(repeat: bytes | None) -> int | None:
    return None if repeat is None else int.from_bytes(blake2b(repeat, digest_size=8).digest(), "big", signed=True)


FOUND = "least long, content long, offset int, n_bytes int, group long, within long"


def _scan_batches(size: int, scan_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Maximal repeats among segments that arrive sorted by ``least``; a run of one hash is never split."""

    def scan(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        found = [
            (*rows[t][:2], start, length, _name(repeat), _name(outer))
            for t, start, length, repeat, outer in maximal_repeats([r[2] for r in rows], size)
        ]
        columns = list(zip(*found)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
        names = ("least", "content", "offset", "n_bytes", "group", "within")
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("least", "content", "segment"))):
                if held >= scan_bytes and row[0] != rows[-1][0]:
                    yield scan(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[2])
        if rows:
            yield scan(rows)

    return run


def _window_batches(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every window of a segment with its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher(LONGEST + size)
        for batch in batches:
            for least, content, segment in zip(*(batch.column(n).to_pylist() for n in ("least", "content", "segment"))):
                offset = np.arange(len(segment) - size + 1)
                hashes = hasher.hashes(np.frombuffer(segment, np.uint8), offset, offset + size)
                columns = np.full(len(offset), least), np.full(len(offset), content), offset.astype(np.int32), hashes.view(np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["least", "content", "offset", "group"])

    return run


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """id, a hash that tells rows of one id apart, and the text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("of"), text.alias("text"))


def repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    crowd: int = CROWD,
    scan_bytes: int = SCAN_BYTES,
) -> DataFrame:
    """Maximal repeats of at least ``min_bytes`` bytes with all their occurrences.

    One row per occurrence: id, of (hash of the row's text), start and n_bytes in UTF-8
    bytes, group, within.  ``group`` names the repeated passage.  An occurrence is given
    under the longest passage that starts there; ``within`` names the group that it also
    belongs to, if any.  Matches never cross texts.  Null and shorter texts have none; rows
    that repeat a text are occurrences of each other.

    Windows under a hash that more than ``crowd`` distinct segments share are counted one
    by one over the cluster, so no task holds a whole crowd; each is a group of its own.
    """
    width = 1 << max(0, (min_bytes // 4).bit_length() - 1)
    texts = _texts(docs, id_column, text_column)
    kind = texts.schema["id"].dataType.simpleString()
    segments = texts.where(F.octet_length("text") >= min_bytes).mapInArrow(
        _segment_batches(min_bytes, width),
        f"id {kind}, of long, start int, windows int, least long, content long, twice boolean",
    )
    repeated = segments.groupBy("least").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n")).where("n > 1")
    path = new_work_dir(docs.sparkSession, "segments")
    segments.join(repeated.select("least"), "least").write.parquet(path)
    segments = docs.sparkSession.read.parquet(path)

    distinct = segments.groupBy("least", "content").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("of", "start", "id")).alias("home"),
        F.first("windows").alias("windows"),
        F.max("twice").alias("twice"),
    )
    mixed = distinct.groupBy("least").agg(F.count("*").alias("n"), F.max("twice").alias("any_twice")).where("n > 1 or any_twice")
    wanted = distinct.drop("twice").join(mixed, "least")
    length = F.col("windows") + F.lit(min_bytes - 1)
    homes = wanted.select("least", "content", "n", "home.*", length.alias("length"))
    same = homes["id"].eqNullSafe(texts["id"]) & (homes["of"] == texts["of"])
    cut = F.substring(texts["text"].cast("binary"), homes["start"] + 1, homes["length"])
    held = homes.join(texts, same).select("least", "content", "n", cut.alias("segment")).dropDuplicates(["least", "content"])
    scanned = (
        held.where(F.col("n") <= crowd)
        .repartition("least")
        .sortWithinPartitions("least")
        .select("least", "content", "segment")
        .mapInArrow(_scan_batches(min_bytes, scan_bytes), FOUND)
    )
    crowded = held.where(F.col("n") > crowd).select("least", "content", "segment").mapInArrow(
        _window_batches(min_bytes), "least long, content long, offset int, group long"
    )
    counted = crowded.groupBy("group").count().where("count > 1").select("group")
    singles = crowded.join(counted, "group").select("least", "content", "offset", F.lit(min_bytes).alias("n_bytes"), "group")
    whole = distinct.where("copies > 1").select(
        "least", "content", F.lit(0).alias("offset"), length.alias("n_bytes"), F.col("content").alias("group")
    )
    found = scanned.unionByName(singles, allowMissingColumns=True).unionByName(whole, allowMissingColumns=True)
    return segments.join(found, ["least", "content"]).select(
        F.col("id").alias(id_column), "of", (F.col("start") + F.col("offset")).alias("start"), "n_bytes", "group", "within"
    )


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans out of each text."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text = text.as_py()
            if not spans.is_valid:
                kept.append(text)
                removed.append(0)
                runs.append(0)
                continue
            spans = spans.values
            start, length = (spans.field(n).to_numpy().astype(np.int64) for n in ("start", "n_bytes"))
            order = np.argsort(start)
            start, reach = start[order], np.maximum.accumulate((start + length)[order])
            opens = np.append(True, start[1:] > reach[:-1])
            starts, ends = start[opens], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(start) - 1)]
            view = memoryview(text)
            kept.append(b"".join(view[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(view)])))
            removed.append(int((ends - starts).sum()))
            runs.append(len(starts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            ["id", "kept", "n_removed", "n_spans"],
        )


def remove_repeated_passages(
    docs: DataFrame, *, min_bytes: int = 200, id_column: str = "doc_id", text_column: str = "text", **limits: int
) -> DataFrame:
    """Each text without the bytes that a passage of ``min_bytes`` bytes found elsewhere covers.

    One row per input row: id, kept (the remaining UTF-8 bytes, joined), n_removed, n_spans
    (maximal removed runs).  Every occurrence is removed, the first one too.  A null text is
    empty.  ``kept`` may start or end within a character, as repeats are of bytes.
    """
    passages = repeated_passages(docs, min_bytes=min_bytes, id_column=id_column, text_column=text_column, **limits)
    spans = passages.groupBy(F.col(id_column).alias("span_id"), F.col("of").alias("span_of")).agg(
        F.collect_set(F.struct("start", "n_bytes")).alias("spans")
    )
    texts = _texts(docs, id_column, text_column)
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.join(spans, F.col("id").eqNullSafe(F.col("span_id")) & (F.col("of") == F.col("span_of")), "left")
    cut = rows.select("id", F.col("text").cast("binary"), "spans").mapInArrow(_keep_rest, f"id {kind}, kept binary, n_removed long, n_spans long")
    return cut.withColumnRenamed("id", id_column)
