"""Similarity join on word shingles: which documents share most of their word runs.

Two documents link when ``100 * |A and B| >= percent * |A or B|`` over their sets of
distinct shingles.  The join returns the classes that links form, not all pairs:

1. Documents with equal sets collapse into one representative.
2. Each set offers its first shingles, rare ones first, as keys.  A set with many common
   shingles also offers the common ones among its smallest, as it may share only those.
   Sets that link agree on a key: surely for sets of up to ``SKETCH`` shingles, otherwise
   but for a chance in the order of 1e-9 at 75 percent.
3. Within a key, a signature tree drops pairs that cannot link.  What is left joins sets
   into clusters, and every true link lies within one cluster.
4. The sets of a cluster meet once; a signature tree finds the exact links among them.
   A cluster too large for a task is cut into tiles, connected by shared pivots; only
   sets outside the cluster's main class are then compared with the other tiles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.graph import connected_components
from tickflow.llm.signature_tree import fold, link_groups, signature, signature_bits
from tickflow.llm.text import WordHasher, shingle_sets
from tickflow.params import materialize

KEYS = 16
SKETCH = 2 * KEYS
#: Above so many documents a shingle is common: it is offered only by documents short of rarer ones or full of common ones.
COMMON = 256
#: Shingles that meet in one task at most: 32 MB of hashes.
TILE = 4_000_000
PIVOTS = 64


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The runs of equal values in the first ``keys`` columns of sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        columns = [np.asarray(batch.column(k)) for k in range(keys)]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        edges = [0, *change.tolist(), len(batch)]
        for low, high in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(c[low] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _edges(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Edges (smallest identifier of a group, member) from (identifiers, group numbers)."""
    left: list[np.ndarray] = []
    right: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        both = [pa.array(np.concatenate(x) if x else np.zeros(0, np.int64)) for x in (left, right)]
        left.clear()
        right.clear()
        return pa.RecordBatch.from_arrays(both, ["a", "b"])

    for ids, group in found:
        order = np.lexsort((ids, group))
        ids, group = ids[order], group[order]
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        head = np.repeat(ids[first], np.diff([*first, len(ids)]))
        joined = head != ids
        if joined.any():
            left.append(head[joined])
            right.append(ids[joined])
        if len(left) >= 10_000:
            yield flush()
    yield flush()


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(id, n, set_key, sketch, bits) of every document: size, digest, smallest hashes and bitmap of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            n, key, sketch, bits = [], [], [], []
            for members in shingle_sets(batch.column(1), width, hasher):
                n.append(len(members))
                key.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
                sketch.append(members[:SKETCH].view(np.int64))
                bits.append(signature(members, signature_bits(len(members))).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(key, pa.binary()),
                    pa.array(sketch, pa.list_(pa.int64())),
                    pa.array(bits, pa.binary()),
                ],
                ["id", "n", "set_key", "sketch", "bits"],
            )

    return docs.mapInArrow(run, "id long, n long, set_key binary, sketch array<long>, bits binary")


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect any two sets which could link."""
    by_key, by_id = Window.partitionBy("key"), Window.partitionBy("id")
    # The n - ceil(percent * n) + 1 first members of two linked sets are never all different.
    prefix = F.least(F.lit(KEYS), F.floor(F.col("n") * (100 - percent) / 100) + 1)
    offered = (
        sets.select("id", "n", F.posexplode("sketch").alias("at", "key"))
        .withColumn("common", F.count("*").over(by_key) > COMMON)
        .withColumn("place", F.row_number().over(by_id.orderBy("common", "key")))
        # Linked sets that share no rare shingle have about ``percent`` common ones; a third of that is enough.
        .withColumn("crowded", F.count_if("common").over(by_id) * 300 >= F.least("n", F.lit(SKETCH)) * percent)
        .where((F.col("place") <= prefix) | (F.col("common") & F.col("crowded") & (F.col("at") < prefix)))
        .select("id", "n", "key", "common")
    )
    # Documents made of common shingles: near copies in large numbers, told apart by size alone.
    by_size = by_key.orderBy("n", "id")
    split = F.coalesce((F.lag("n").over(by_size) * 100 < F.col("n") * percent).cast("int"), F.lit(0))
    crowds = (
        offered.where("common")
        .withColumn("split", split)
        .withColumn("run", F.sum("split").over(by_size))
        .select(F.min("id").over(Window.partitionBy("key", "run")).alias("a"), F.col("id").alias("b"))
        .where("a <> b")
    )
    shared = offered.where(~F.col("common")).withColumn("members", F.count("*").over(by_key)).where("members > 1")
    rest = shared.select("key", "id", "n").join(sets.select("id", "bits"), "id").select("key", "id", "n", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for table in _groups(batches, 1):
                ids, n = np.asarray(table["id"]), np.asarray(table["n"])
                bits = [np.frombuffer(b, np.uint64) for b in table["bits"].to_pylist()]
                widths = np.array([len(b) * 64 for b in bits])
                for width in np.unique(widths):  # sizes of linked sets, so their widths too, are close
                    near = np.flatnonzero((widths == width) | (widths == 2 * width))
                    if len(near) > 1:
                        yield ids[near], link_groups(np.array([fold(bits[i], width) for i in near]), n[near], percent)

        yield from _edges(found())

    pairs = rest.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")
    return crowds.union(pairs).distinct()


def _exact_links(members: DataFrame, percent: int) -> DataFrame:
    """Edges that connect linked sets of (cluster, tile, id, members), each tile in one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for table in _groups(batches, 2):
                ids = np.asarray(table["id"])
                sets = [np.frombuffer(b, np.uint64) for b in table["members"].to_pylist()]
                sizes = np.array([len(s) for s in sets])
                width = signature_bits(float(sizes.mean()))

                def linked(i: int, j: int) -> bool:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    return 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)

                bits = np.array([signature(s, width) for s in sets])
                yield ids, link_groups(bits, sizes, percent, linked)

        yield from _edges(found())

    ordered = members.repartition("cluster", "tile").sortWithinPartitions("cluster", "tile")
    return ordered.select("cluster", "tile", "id", "members").mapInArrow(run, "a long, b long")


def _cluster_links(docs: DataFrame, clusters: DataFrame, width: int, percent: int, tile: int) -> DataFrame:
    """(node, component) of linked sets, from whole texts of the documents in ``clusters`` (id, n, cluster)."""
    load = clusters.groupBy("cluster").agg(F.ceil(F.sum("n") / tile).cast("int").alias("tiles"), F.count("*").alias("size"))
    clusters = clusters.join(load, "cluster").withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    texts = docs.join(clusters.drop("n"), "id").select("cluster", "tile", "tiles", "size", "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(5), width, hasher)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], sets], [*batch.schema.names[:5], "members"])

    sets = texts.mapInArrow(run, "cluster long, tile int, tiles int, size long, id long, members binary")
    if load.where("tiles > 1").isEmpty():
        return _exact_links(sets, percent).select(F.col("b").alias("node"), F.col("a").alias("component"))

    sets = materialize(sets)
    pivot = (F.col("tiles") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("size")) < PIVOTS)
    everywhere = F.when(pivot, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array("tile"))
    first = materialize(_exact_links(sets.withColumn("tile", F.explode(everywhere)), percent))
    # Of a tiled cluster, sets outside the largest class so far must still meet every tile.
    named = sets.where("tiles > 1").join(connected_components(first).withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("component", F.coalesce("component", "id"))
    main = named.groupBy("cluster", "component").agg(F.count("*").alias("held")).groupBy("cluster")
    named = named.join(main.agg(F.max_by("component", F.struct("held", "component")).alias("main")), "cluster")
    stray = named.where("component <> main")
    strips = stray.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("members") / 8) / tile).cast("int").alias("strips"))
    strip = F.pmod(F.xxhash64("id", F.lit(2)), F.col("strips")).cast("int")
    meet = "cluster", "id", "members", (F.col("strip") * F.col("tiles") + F.col("tile")).alias("tile")
    one = stray.join(strips, "cluster").withColumn("strip", strip)
    one = one.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(*meet)
    other = named.join(strips, "cluster").withColumn("strip", F.explode(F.sequence(F.lit(0), F.col("strips") - 1)))
    second = _exact_links(one.union(other.select(*meet)), percent)
    return connected_components(first.union(second))


def similar_documents(docs: DataFrame, *, width: int = 5, percent: int = 75, tile: int = TILE) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest doc_id reachable by links) per document.

    Words are runs without white space, A-Z in lower case; a text of fewer than ``width``
    words is one shingle.  Null texts and texts without words have no shingles and link
    with nothing.  Repeated rows get one result row each; an empty table gives an empty
    result.  doc_id is an integer that names one text.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sketches = materialize(_sketches(slim, width))
    first = [F.first(c).alias(c) for c in ("n", "sketch", "bits")]
    sets = sketches.where("n > 0 and id is not null").groupBy("set_key").agg(F.min("id").alias("id"), *first)
    clusters = connected_components(_candidates(sets, percent))
    clusters = clusters.join(sets.select("id", "n"), clusters["node"] == sets["id"])
    clusters = materialize(clusters.select("id", "n", F.col("component").alias("cluster")))
    linked = _cluster_links(slim, clusters, width, percent, tile)
    names = sets.select("set_key", "id").join(linked.withColumnRenamed("node", "id"), "id", "left")
    names = names.select("set_key", F.coalesce("component", "id").alias("name"))
    return sketches.select("id", "n", "set_key").join(names, "set_key", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("name")).otherwise(F.col("id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` that name their class of similar documents, with all their columns.

    Rows without a doc_id cannot be named, so all of them stay.
    """
    names = similar_documents(docs, width=width, percent=percent).where("doc_id is null or doc_id = component_id")
    names = names.select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(names, docs["doc_id"].eqNullSafe(names["_kept_id"]), "left_semi")
