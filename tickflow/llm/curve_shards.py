"""Shards along a Hilbert curve, so that files can be skipped on several columns at once.

Each document's metadata are quantised into one cell of a grid; the cells are ordered by
a Hilbert curve, which keeps near cells near.  Documents sorted by that order are cut
into runs of equal length.  Every shard, and every file in it, then covers a small box
of the metadata, and the column ranges in the file footers rule most files out.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from tickflow.params import materialize

#: Bits of each grid coordinate.
BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of grid coordinates below ``2**bits``."""
    axes = [cells[:, k].astype(np.int64) for k in range(cells.shape[1])]
    # From the coarsest level down, turn each sub-cube into the curve's standard position.
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k, axis in enumerate(axes):
            upper = (axis & bit) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swap)
            if k:
                axes[k] = axis ^ swap
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes = [axis ^ flip for axis in axes]
    order = [(axis >> level) & 1 for level in range(bits - 1, -1, -1) for axis in axes]
    return reduce(lambda index, bit: (index << 1) | bit, order)


@pandas_udf(LongType())
def _curve(cells: pd.DataFrame) -> pd.Series:
    return pd.Series(hilbert_index(cells.to_numpy(), BITS))


def _name(column: str) -> Column:
    """A name as text; null counts as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _named(docs: DataFrame, column: str) -> Column:
    """Grid coordinate of a name: which of ``2**BITS`` equal parts of the rows, sorted by name, it starts in.

    So near names lie in near cells.  Rows are counted per name first; the driver gets one name per part at most.
    """
    counts = docs.groupBy(_name(column).alias("name")).agg(F.count("*").alias("held"))
    names = materialize(materialize(counts).repartitionByRange("name").withColumn("part", F.spark_partition_id()))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = names.groupBy("part").agg(F.sum("held").alias("rows")).select(
        "part",
        F.coalesce(F.sum("rows").over(earlier.orderBy("part")), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"),
    )
    inside = F.coalesce(F.sum("held").over(earlier.partitionBy("part").orderBy("name")), F.lit(0))
    placed = names.withColumn("inside", inside).join(F.broadcast(parts), "part")
    cell = F.expr(f"cast((before + inside) * {1 << BITS} div total as int)")
    cuts = sorted(placed.groupBy(cell.alias("cell")).agg(F.min("name")).collect())
    if not cuts:
        return F.lit(0)
    passed = F.filter(F.array(*[F.lit(name) for _, name in cuts]), lambda first: first <= _name(column))
    return F.get(F.array(*[F.lit(cell) for cell, _ in cuts]), F.size(passed) - 1)


def curve_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard and curve for every document.

    The grid is language and source, in order of name, and size (in steps of a quarter of
    a power of two).
    Shards hold equal numbers of rows, at most one apart; slots count from 0 in each.
    Ties on the curve go by text checksum and doc_id, so copies lie together.  Null and
    empty texts have size 1; repeated rows take a slot each; an empty table gives an
    empty result.  ``grown_shard`` is null: row counts alone decide the cuts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    step = F.least(F.floor(F.log2(size) * 4), F.lit((1 << BITS) - 1)).cast("int")
    cells = F.struct(_named(docs, "lang").alias("a"), _named(docs, "source").alias("b"), step.alias("c"))
    rows = docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), _curve(cells).alias("curve"))
    order = ["curve", "text_crc32", "doc_id"]
    ordered = materialize(materialize(rows).repartitionByRange(*order).sortWithinPartitions(*order))

    # A row's rank is its place in its partition plus the rows of the partitions before.
    placed = ordered.withColumn("part", F.spark_partition_id()).withColumn(
        "place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    )
    parts = placed.groupBy("part").agg(F.count("*").alias("held"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part",
        F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy()).alias("total"),
    )
    ranked = placed.join(F.broadcast(parts), "part").withColumn("rank", F.col("before") + F.col("place"))
    ranked = ranked.withColumn("shard", F.expr(f"cast(rank * {shards} div total as int)"))
    return ranked.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``docs`` to one folder per shard, in curve order, for readers that skip files by column ranges."""
    placed = curve_shards(docs, shards).select(F.col("doc_id").alias("_id"), "shard", "slot")
    rows = docs.join(placed, docs["doc_id"] == placed["_id"]).drop("_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
