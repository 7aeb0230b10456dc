"""Variable-capacity best-fit packing of documents into training sequences.

Several sequence lengths are permitted.  Pieces are placed longest first into the open
bin they fill best; if none has room, the bin size that costs least for what is still to
be placed is opened, and in the end every bin shrinks to the smallest size that holds
its contents.  Tasks pack the documents of their own partition, so texts are not
shuffled, and a bin never spans tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.text import SPACE, text_chunks

CAPACITIES = (512, 1024, 2048, 4096)
#: Cost of a sequence besides its length, in words: what a sequence takes however short it is.
OVERHEAD = 16
#: Texts held by a task before it packs them.
PACK_BYTES = 48 << 20


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...], overhead: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin of each piece, capacity of each bin) for positive lengths up to the largest capacity."""
    sizes = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    ordered = lengths[order]
    ahead = np.concatenate([np.cumsum(ordered[::-1])[::-1], [0]])  # words from each place on
    negated = -ordered
    bins = np.zeros(len(lengths), np.int64)
    used: list[int] = []
    room: list[tuple[int, int]] = []  # (free words, bin), smallest first
    for place, item in enumerate(order.tolist()):
        length = int(lengths[item])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            # Least cost for a word that the bin will carry, as far as later pieces can fill it.
            def price(size: int, length: int = length, place: int = place) -> float:
                fitting = max(place + 1, int(np.searchsorted(negated, length - size)))
                return (size + overhead) / (length + min(size - length, int(ahead[fitting])))

            free, chosen = min((s for s in sizes if s >= length), key=price), len(used)
            used.append(0)
        used[chosen] += length
        bins[item] = chosen
        if free > length:
            insort(room, (free - length, chosen))
    return bins, np.array(sizes)[np.searchsorted(sizes, used)] if used else np.zeros(0, np.int64)


def cut_texts(column: pa.Array, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """(row, piece, words, text) of the pieces: whole texts, or runs of ``most`` words of longer ones.

    The pieces of a text, put together again, are the text.
    """
    rows, pieces, words, texts = [], [], [], []
    for low, high, data, offsets in text_chunks(column):
        inside = ~SPACE[data]
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        start[begins] = inside[begins]
        starts = np.flatnonzero(start)
        bounds = np.searchsorted(starts, offsets)
        for row in range(high - low):
            own = starts[bounds[row] : bounds[row + 1]]
            cuts = [int(offsets[row]), *own[most::most].tolist(), int(offsets[row + 1])]
            for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                rows.append(low + row)
                pieces.append(piece)
                words.append(min(most, len(own) - piece * most))
                texts.append(data[a:b].tobytes())
    return np.array(rows, np.int64), np.array(pieces, np.int32), np.array(words, np.int64), texts


def pack_documents(
    docs: DataFrame, *, capacities: tuple[int, ...] = CAPACITIES, overhead: int = OVERHEAD, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """sequence_id, capacity, position, doc_id, piece, n_words and text of every piece.

    Lengths are in words.  A text longer than the largest capacity is cut into pieces
    that add up to it.  ``position`` is the number of words before the piece in its
    sequence.  Null and empty texts, and those of white space only, take no room: they
    are returned with no sequence.  Repeated rows are packed like others.
    """
    slim = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    most = max(capacities)

    def pack(held: list[pa.RecordBatch], first: int) -> tuple[pa.RecordBatch, int]:
        table = pa.Table.from_batches(held).combine_chunks()
        column = table["text"].combine_chunks()
        rows, pieces, words, texts = cut_texts(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column, most)
        placed = words > 0
        bins, sizes = best_fit(words[placed], capacities, overhead)
        sequence, capacity, position = (np.zeros(len(words), np.int64) for _ in range(3))
        sequence[placed], capacity[placed] = first + bins, sizes[bins]
        order = np.lexsort((-words, sequence, ~placed))
        before = np.cumsum(words[order]) - words[order]
        new = np.concatenate([[True], sequence[order][1:] != sequence[order][:-1]])[: len(order)]
        position[order] = before - np.maximum.accumulate(np.where(new, before, 0)) if len(order) else 0
        columns = [
            pa.array(sequence, mask=~placed),
            pa.array(capacity.astype(np.int32), mask=~placed),
            pa.array(position.astype(np.int32), mask=~placed),
            table["doc_id"].combine_chunks().take(pa.array(rows)),
            pa.array(pieces),
            pa.array(words.astype(np.int32)),
            pa.array(texts, pa.binary()).cast(pa.string()),
        ]
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
        names = ["sequence_id", "capacity", "position", "doc_id", "piece", "n_words", "text"]
        return pa.RecordBatch.from_arrays(columns, names).take(pa.array(order)), first + len(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, first = 0, TaskContext.get().partitionId() << 33
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= pack_bytes:
                packed, first = pack(held, first)
                yield packed
                held, size = [], 0
        if held:
            yield pack(held, first)[0]

    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(
        run, f"sequence_id long, capacity int, position int, doc_id {kind}, piece int, n_words int, text string"
    )
