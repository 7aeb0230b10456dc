"""Per-window ranking by flow metric with an anchored epsilon dense rank.

Within a ranking group (a window), rows sort by metric descending, then by the
tie-break columns ascending (code, byte order); ``position`` is the 1-based
place in that order.  ``rank`` starts at 1; a row keeps the current rank while
its metric is within epsilon of the *anchor* -- the metric of the first row of
the current rank -- otherwise it opens the next rank and becomes the anchor.
The anchor does not move within a rank, so 1.8e-9, 1.2e-9, 0.6e-9, 0 rank
1, 1, 2, 2 (a plain dense rank gives 1, 2, 3, 4).

Computation, all partitioned by the ranking group:

1. ``row_number`` gives the position; a break flag marks rows more than epsilon
   below their predecessor.  Runs between breaks ("chains") are usually single
   rows or exact ties.
2. A chain whose total spread is within epsilon is one rank.  Only chains that
   spread wider need the sequential anchor walk; those are gathered per chain,
   walked with a JVM-side ``aggregate`` that records anchor positions (cost
   linear in the chain plus the square of its rank count), and joined back.
3. ``rank`` is the running count of anchors.

A chain's rank count never exceeds its length, and the chain count up to a row
never exceeds that row's rank, so with a rank cut ``max_rank`` rows of chains
numbered above the cut are dropped before the walk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPSILON = 1e-9


def rank_by_metric(
    df: DataFrame,
    group_cols: Sequence[str],
    tie_cols: Sequence[str] = ("code",),
    metric: str = "metric",
    epsilon: float = EPSILON,
    max_rank: int | None = None,
) -> DataFrame:
    """Add ``position`` and ``rank`` per group; with ``max_rank`` keep rank <= max_rank.

    ``max_rank`` <= 0 keeps nothing.  Ties at the cut are all kept.
    """
    if max_rank is not None and max_rank <= 0:
        return df.withColumn("position", F.lit(0)).withColumn("rank", F.lit(0)).where(F.lit(False))
    group = list(group_cols)
    order = [F.col(metric).desc()] + [F.col(c).asc() for c in tie_cols]
    w = Window.partitionBy(*group).orderBy(*order)
    prev = F.lag(metric).over(w)
    d = (
        df.withColumn("position", F.row_number().over(w))
        .withColumn("_brk", F.coalesce((prev - F.col(metric)) > F.lit(epsilon), F.lit(True)).cast("int"))
        .withColumn("_chain", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    if max_rank is not None:
        d = d.where(F.col("_chain") <= F.lit(max_rank))
    wc = Window.partitionBy(*group, "_chain")
    d = d.withColumn("_spread", F.max(metric).over(wc) - F.min(metric).over(wc))
    wide = F.col("_spread") > F.lit(epsilon)

    anchors = (
        d.where(wide)
        .groupBy(*group, "_chain")
        .agg(F.array_sort(F.collect_list(F.struct("position", F.col(metric).alias("m")))).alias("_rows"))
        .select(*group, F.explode(_anchor_positions(F.col("_rows"), epsilon)).alias("position"))
        .withColumn("_is_anchor", F.lit(1))
    )
    d = d.join(anchors, on=[*group, "position"], how="left")
    anchor_flag = F.when(wide, F.coalesce(F.col("_is_anchor"), F.lit(0))).otherwise(F.col("_brk"))
    d = d.withColumn("_anchor", anchor_flag).withColumn(
        "rank",
        F.sum("_anchor").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"),
    )
    d = d.withColumn("position", F.col("position").cast("int"))
    if max_rank is not None:
        d = d.where(F.col("rank") <= F.lit(max_rank))
    return d.drop("_brk", "_chain", "_spread", "_is_anchor", "_anchor")


def _anchor_positions(rows: Column, epsilon: float) -> Column:
    """Positions of the anchors in a chain sorted by position (metric descending)."""
    first = F.element_at(rows, 1)
    init = F.struct(first["m"].alias("a"), F.array(first["position"]).alias("p"))
    walked = F.aggregate(
        F.slice(rows, F.lit(2), F.greatest(F.size(rows) - F.lit(1), F.lit(0))),
        init,
        lambda acc, r: F.when(
            F.abs(acc["a"] - r["m"]) > F.lit(epsilon),
            F.struct(r["m"].alias("a"), F.concat(acc["p"], F.array(r["position"])).alias("p")),
        ).otherwise(acc),
    )
    return walked["p"]


def nest_entries(ranked: DataFrame, group_cols: Sequence[str], entry_cols: Sequence[str]) -> DataFrame:
    """One row per group with ``entries``: structs of ``entry_cols`` in position order."""
    rec = F.struct(F.col("position").alias("_pos"), *[F.col(c) for c in entry_cols])
    sorted_entries = F.array_sort(F.collect_list(rec))
    return ranked.groupBy(*group_cols).agg(
        F.transform(sorted_entries, lambda e: F.struct(*[e[c].alias(c) for c in entry_cols])).alias("entries")
    )
