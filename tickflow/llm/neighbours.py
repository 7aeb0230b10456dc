"""Approximate nearest neighbours from a neighbour graph.

The graph grows by descent: neighbours of neighbours are likely neighbours, so in each
round the vectors around a node are compared with each other and every node keeps the
nearest it has seen.  It starts from comparisons within random blocks.  A query then walks
the graph greedily: it holds the best nodes found so far and in each round looks at the
neighbours of those it has not opened yet.  All rounds are Spark joins of slim tables.

How many nodes a query must hold grows with the table.  So a sample of the queries is also
answered exactly, by a scan of all vectors, and while the walk misses too many of those
answers it goes on and holds twice as many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.params import materialize

#: Neighbours kept per node, and as many nodes that point to it.
DEGREE = 20
#: Vectors compared with each other at the start, in each of STARTS random groupings.
BLOCK, STARTS = 2048, 4
#: The graph has settled once a descent renews no more than this share of its edges.
SETTLED = 0.01
#: Best nodes that a query holds at first.
BEAM = 400
#: The walk ends once it has found this share of the sample's nearest nodes.
RECALL, SAMPLE = 0.98, 200
#: Nodes every query starts from besides its own, so that separate parts of the graph are reached.
ENTRIES = 64
#: Queries searched at once: their vectors (256 bytes each at 64 dimensions) are broadcast.
QUERY_BATCH = 50_000


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups by the first column of sorted batches, with the groups' row edges."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.asarray(batch.column(0))
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and len(keys) and held[-1].column(0)[-1].as_py() != keys[0]:
            cuts = np.concatenate([[0], cuts])
        if len(cuts):
            held.append(batch.slice(0, int(cuts[-1])))
            table = pa.Table.from_batches(held)
            own = np.asarray(table.column(0))
            yield table, np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1, [len(own)]])
            held = []
            batch = batch.slice(int(cuts[-1]))
        if len(batch):
            held.append(batch)
    if held:
        table = pa.Table.from_batches(held)
        own = np.asarray(table.column(0))
        yield table, np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1, [len(own)]])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a binary column of single-precision vectors, in double precision."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, np.float32).reshape(len(column), -1).astype(np.float64)


def _nearest(x: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, squared distances) of the nearest other rows of each row."""
    square = (x * x).sum(1)
    far = square[:, None] + square[None, :] - 2 * (x @ x.T)
    np.fill_diagonal(far, np.inf)
    count = min(count, len(x) - 1)
    near = np.argpartition(far, count - 1, axis=1)[:, :count]
    return near, np.maximum(np.take_along_axis(far, near, 1), 0)


def _compare(groups: DataFrame, count: int) -> DataFrame:
    """Edges (a, b, d, opened: false) between near members of each group of (grp, id, vec, worst).

    Only edges shorter than a node's ``worst`` so far are returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in _whole_groups(batches):
            ids, worst, x = np.asarray(table["id"]), np.asarray(table["worst"]), _matrix(table["vec"])
            found = []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                if high - low > 1:
                    near, far = _nearest(x[low:high], count)
                    row, place = np.nonzero(far < worst[low:high, None])
                    found.append((ids[low + row], ids[low + near[row, place]], far[row, place]))
            if found:
                a, b, d = (np.concatenate(c) for c in zip(*found, strict=True))
                columns = [pa.array(a), pa.array(b), pa.array(d), pa.array(np.zeros(len(a), bool))]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "d", "opened"])

    ordered = groups.select("grp", "id", "vec", "worst").repartition("grp").sortWithinPartitions("grp")
    return ordered.mapInArrow(run, "a long, b long, d double, opened boolean")


def _best(edges: DataFrame, node: str, other: str, count: int) -> DataFrame:
    """The ``count`` shortest distinct edges of each node, numbered by ``place``."""
    near = Window.partitionBy(node).orderBy("d", other)
    edges = edges.repartition(node).groupBy(node, other).agg(F.min("d").alias("d"), F.max("opened").alias("opened"))
    return edges.withColumn("place", F.row_number().over(near)).where(F.col("place") <= count)


def _around(edges: DataFrame) -> DataFrame:
    """(id, near, worst): each node's neighbours, nodes that point to it, and its longest edge."""
    back = Window.partitionBy("b").orderBy("d", "a")
    into = edges.withColumn("place", F.row_number().over(back)).where(F.col("place") <= DEGREE)
    both = edges.select("a", "b", "d").union(into.select("b", "a", F.lit(None).cast("double")))
    return both.groupBy(F.col("a").alias("id")).agg(F.collect_set("b").alias("near"), F.max("d").alias("worst"))


def neighbour_graph(nodes: DataFrame, total: int) -> DataFrame:
    """(id, near) of a neighbour graph over ``nodes`` (id, vec), with links in both directions.

    Descents go on until few edges change, so a larger table gets as many as it needs.
    """
    blocks = math.ceil(total / BLOCK)
    grp = F.col("start") * blocks + F.pmod(F.xxhash64("id", "start"), F.lit(blocks))
    groups = nodes.withColumn("start", F.explode(F.array(*[F.lit(s) for s in range(STARTS)])))
    edges = _compare(groups.withColumn("grp", grp).withColumn("worst", F.lit(math.inf)), DEGREE // 2)
    edges = materialize(_best(edges, "a", "b", DEGREE))
    fresh = edges.count()
    while fresh > SETTLED * total * DEGREE:
        # Every node sends its vector to the nodes around it, where the senders are compared.
        sent = _around(edges).join(nodes, "id").select("id", "vec", F.coalesce("worst", F.lit(math.inf)).alias("worst"), F.explode("near").alias("grp"))
        known = edges.select("a", "b", "d", F.lit(True).alias("opened"))
        edges = materialize(_best(known.union(_compare(sent, DEGREE // 2)), "a", "b", DEGREE))
        fresh = edges.where(~F.col("opened")).count()
    return materialize(_around(edges).select("id", "near"))


def _distances(pairs: DataFrame) -> DataFrame:
    """(query, node, d) from (query, node, query_vec, vec)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                gap = _matrix(batch.column(2)) - _matrix(batch.column(3))
                d = pa.array((gap * gap).sum(1))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), d], ["query", "node", "d"])

    return pairs.select("query", "node", "query_vec", "vec").mapInArrow(run, "query long, node long, d double")


def exact_sample(queries: DataFrame, nodes: DataFrame, count: int, size: int = SAMPLE) -> DataFrame:
    """(query, node): the ``count`` nearest other nodes of ``size`` of the queries, by a scan of all nodes."""
    asked = queries.orderBy(F.xxhash64("id"), "id").limit(size).collect()
    ids = np.array([row["id"] for row in asked], np.int64)
    x = _matrix(pa.array([row["vec"] for row in asked], pa.binary())) if asked else np.zeros((0, 0))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(ids):
                continue
            own, y = np.asarray(batch.column(0)), _matrix(batch.column(1))
            far = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T)
            far[ids[:, None] == own[None, :]] = np.inf
            near = np.argsort(far, axis=1)[:, :count]
            d = np.take_along_axis(far, near, 1).ravel()
            query, node = np.repeat(ids, near.shape[1]), own[near].ravel()
            yield pa.RecordBatch.from_arrays([pa.array(c[np.isfinite(d)]) for c in (query, node, d)], ["query", "node", "d"])

    found = nodes.select("id", "vec").mapInArrow(scan, "query long, node long, d double")
    return materialize(_best(found.withColumn("opened", F.lit(False)), "query", "node", count).select("query", "node"))


def _walk(
    queries: DataFrame, nodes: DataFrame, graph: DataFrame, entries: list[int], settled: int, sample: DataFrame, width: int = BEAM
) -> DataFrame:
    """(query, node, d): the best nodes found from each query's own node and the entries.

    The walk ends when no query has a new node among its ``settled`` best and enough of
    ``sample`` is found; until then each query holds more nodes.
    """
    wanted = sample.join(queries.select(F.col("id").alias("query")), "query")
    wanted, sought = F.broadcast(wanted), wanted.count()
    vectors = F.broadcast(queries.select(F.col("id").alias("query"), F.col("vec").alias("query_vec")))
    start = F.array_union(F.array("id"), F.array(*[F.lit(e).cast("long") for e in entries]))
    reached = queries.select(F.col("id").alias("query"), F.explode(start).alias("node"))
    beam = None
    while True:
        reached = reached.repartition("node").dropDuplicates(["node", "query"])
        scored = _distances(reached.join(nodes.withColumnRenamed("id", "node"), "node").join(vectors, "query"))
        scored = scored.withColumn("opened", F.lit(False))
        if beam is not None:
            scored = scored.union(beam.select("query", "node", "d", F.lit(True)))
        beam = materialize(_best(scored, "query", "node", width))
        front = beam.where(~F.col("opened"))
        if front.where(F.col("place") <= settled).isEmpty():
            hit = beam.where(F.col("place") <= settled).join(wanted, ["query", "node"]).count()
            if hit >= RECALL * sought or front.isEmpty():
                break
            width *= 2
        reached = front.join(graph, front["node"] == graph["id"]).select("query", F.explode("near").alias("node"))
    return beam.select("query", "node", "d", "opened")


def nearest_neighbours(
    vectors: DataFrame, is_query, *, id_column: str = "vec_id", vector_column: str = "embedding", count: int = 10
) -> DataFrame:
    """query_id, rank, vec_id and score (Euclidean distance) of the nearest rows found for each query.

    ``is_query`` is a condition on the rows of ``vectors``; all rows are candidates.
    Vectors that are null, zero or hold null or non-finite components take no part, nor
    do those of another length than most.  Equal vectors are one node of the graph and
    all count as candidates, the smaller identifiers first.  Distances are exact; only
    the choice of candidates is approximate.  Too few candidates give fewer rows; an
    empty table gives an empty result.
    """
    value = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), value.alias("value"), is_query.alias("asks"))
    finite = F.forall("value", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = rows.where(finite & F.exists("value", lambda x: x != 0))
    usual = rows.groupBy(F.size("value").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("value") == (usual["width"] if usual else 0))

    # Of equal vectors one stands for all; the smallest identifiers suffice as answers.
    same = Window.partitionBy("value").orderBy("id")
    copies = rows.select("id", "value").distinct().withColumn("place", F.row_number().over(same))
    classes = copies.where(F.col("place") <= count + 1).groupBy("value").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    classes = materialize(classes.select(F.get("ids", F.lit(0)).alias("id"), "ids", "value"))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.asarray(batch.column(1).flatten()).reshape(len(batch), -1) / scale
            packed = pa.array([v.tobytes() for v in np.clip(x, -limit, limit).astype(np.float32)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["id", "vec"])

    # The scale is that of a usual vector: an outlier must not flatten the others.
    largest = F.array_max(F.transform("value", F.abs))
    scale = classes.select(F.percentile_approx(largest, 0.5)).first()[0] or 1.0
    limit = float(np.finfo(np.float32).max)
    nodes = materialize(classes.select("id", "value").mapInArrow(single, "id long, vec binary"))
    total = nodes.count()
    asked = rows.where("asks").select(F.col("id").alias("query_id"), "value").distinct()
    asked = materialize(asked.join(classes.select(F.col("id").alias("query"), "value"), "value").select("query_id", "query", "value"))
    seekers = asked.select(F.col("query").alias("id")).distinct().join(nodes, "id")
    graph = neighbour_graph(nodes, max(total, 1))
    entries = [row["id"] for row in nodes.select("id").orderBy(F.xxhash64("id")).limit(ENTRIES).collect()]
    seekers = materialize(seekers)
    parts = math.ceil(seekers.count() / QUERY_BATCH)
    sample = exact_sample(seekers, nodes, count)
    found = None
    for part in range(max(parts, 1)):
        batch = materialize(seekers.where(F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))) == part))
        best = _best(_walk(batch, nodes, graph, entries, 3 * count, sample), "query", "node", 3 * count)
        found = best if found is None else found.union(best)

    exact = F.sqrt(
        F.aggregate(F.zip_with("value", "other", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
    )
    answers = found.join(asked, "query").join(
        classes.select(F.col("id").alias("node"), "ids", F.col("value").alias("other")), "node"
    )
    answers = answers.select("query_id", exact.alias("score"), F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
