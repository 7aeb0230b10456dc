"""Document quality by histogram gradient-boosted trees over text statistics.

Tasks turn each whole text into a few statistics: character classes, word lengths,
repetition, punctuation.  Boosting runs on the driver over a sample of labelled rows
whose size is a parameter.  The trees are then flattened into arrays of split features,
thresholds and leaf values, which score whole batches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.text import WordHasher, text_chunks
from tickflow.params import materialize

MAX_TRAINING_ROWS = 50_000
#: Statistics per text.
WIDTH = 15

#: Byte classes counted in every text.
CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@\\^_`{|}~[]",
    b"\n",
    bytes(range(0xC0, 0x100)),
    bytes(range(0x80, 0xC0)),
)


def _safe(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a / np.maximum(b, 1)


def text_statistics(column: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row of statistics per text; zeros for null and empty texts."""
    blocks = []
    for low, high, data, offsets in text_chunks(column):
        words, lengths, bounds = hasher.words(data, offsets)
        size = np.diff(offsets).astype(np.float64)
        counts = []
        for members in CLASSES:
            table = np.zeros(256, dtype=np.int64)
            table[list(members)] = 1
            sums = np.concatenate([[0], np.cumsum(table[data])])
            counts.append((sums[offsets[1:]] - sums[offsets[:-1]]).astype(np.float64))
        small, capital, digit, point, shout, symbol, line, lead, rest = counts
        chars, n = size - rest, np.diff(bounds).astype(np.float64)

        def per_row(values: np.ndarray, edges: np.ndarray = bounds) -> np.ndarray:
            sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
            return sums[edges[1:]] - sums[edges[:-1]]

        # Distinct words: sort the hashes within each row and count the changes.
        row = np.repeat(np.arange(high - low, dtype=np.uint64), np.diff(bounds))
        keys = np.sort((row << np.uint64(40)) | (words >> np.uint64(24)))
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
        again = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
        mean = _safe(per_row(lengths), n)
        spread = np.sqrt(np.maximum(_safe(per_row(lengths.astype(np.float64) ** 2), n) - mean**2, 0))
        blocks.append(
            np.column_stack(
                [
                    np.log1p(chars), np.log1p(n), mean, spread,
                    _safe(per_row(fresh), n), _safe(per_row(again), n), _safe(per_row(lengths <= 3), n),
                    _safe(small, chars), _safe(capital, small + capital), _safe(digit, chars), _safe(lead, chars),
                    _safe(point, n), _safe(shout, n), _safe(symbol, n), _safe(line, n),
                ]
            )
        )
    return np.concatenate(blocks) if blocks else np.zeros((0, WIDTH))


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees as arrays: node k has the children 2k+1 and 2k+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node[0:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, *, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64
) -> FlatTrees:
    """Boost trees on the logistic loss over per-feature histograms.

    Labels of one kind only give a constant score; no labels at all give 0.5.
    """
    inner = 2**depth - 1
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
    total = np.full(len(y), np.log(share / (1 - share)))
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if not len(y) or y.min() == y.max():
        return FlatTrees(base, feature[:0], threshold[:0], value[:0])
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T, strict=True)]
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            local = node - first
            for f, codes in enumerate(binned):
                key, size = local * bins + codes, width * bins
                g = np.bincount(key, grad, size).reshape(width, bins).cumsum(1)
                h = np.bincount(key, hess, size).reshape(width, bins).cumsum(1)
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, : len(cuts[f])]
                if gain.shape[1]:
                    at = gain.argmax(1)
                    better = np.flatnonzero(gain[np.arange(width), at] > best)
                    best[better] = gain[better, at[better]]
                    feature[t, first + better], threshold[t, first + better] = f, cuts[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, hess, inner + 1) + 1)
        total += value[t][leaf]
    return FlatTrees(base, feature, threshold, value)


def document_statistics(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, statistics) of every whole text."""
    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            x = text_statistics(batch.column(1), hasher)
            flat = pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), flat], ["id", "statistics"])

    kind = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {kind}, statistics array<double>")


def held_out(column: str) -> F.Column:
    """True for the fifth of the identifiers that training never sees."""
    return F.crc32(F.col(column).cast("string")) % 5 == 0


def fit_quality(statistics: DataFrame, labels: DataFrame, *, max_rows: int = MAX_TRAINING_ROWS) -> FlatTrees:
    """Fit on labelled rows outside the held-out fifth, about ``max_rows`` of them at most.

    ``labels`` has (doc_id, quality); rows without a label or an identifier are left out.
    Where there are more rows than ``max_rows``, those with the smallest hashes are taken.
    """
    known = labels.where("doc_id is not null and quality is not null").select(F.col("doc_id").alias("id"), "quality")
    known = known.where(~held_out("id")).join(statistics, "id")
    share = min(1.0, max_rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).toArrow()
    x = np.array(picked["statistics"].combine_chunks().flatten()).reshape(-1, WIDTH)
    y = (np.array(picked["quality"]) > 0).astype(np.float64)
    order = np.lexsort([*x.T, y])  # the same trees whatever order the rows arrive in
    return fit_trees(x[order], y[order])


def quality_scores(
    docs: DataFrame, labels: DataFrame, *, threshold: float = 0.3, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted for every document.

    Null and empty texts are scored like any other, from all-zero statistics.
    Repeated rows get one result row each; an empty table gives an empty result.
    """
    statistics = materialize(document_statistics(docs))
    model = fit_quality(statistics, labels, max_rows=max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).flatten()).reshape(-1, WIDTH)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["id", "score"])

    kind = statistics.schema["id"].dataType.simpleString()
    return statistics.mapInArrow(run, f"id {kind}, score double").select(
        F.col("id").alias("doc_id"),
        F.coalesce(held_out("id"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, *, threshold: float = 0.3, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``, with all their columns.

    Texts are read once for the statistics of labelled rows and once to score and
    filter in place, so no text is shuffled.
    """
    model = fit_quality(materialize(document_statistics(docs)), labels, max_rows=max_rows)
    position = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            keep = model.score(text_statistics(batch.column(position), hasher)) >= threshold
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)
