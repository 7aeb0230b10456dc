"""Running maximum along a time order, computed without a single-partition scan.

A running maximum over a whole feed (for example the greatest event time seen
before each record arrived) is a prefix scan.  A window with no partition key
would pull every row into one task, so the scan is split by time buckets:

* rows are scanned inside their finest bucket (partitioned window);
* each bucket contributes one row (its maximum) to a bucket table, whose own
  prefix is computed the same way with coarser buckets;
* the coarsest table has one row per coarse bucket of the time span, a size set
  by the span and the bucket width, not by the data volume.

The result for a row is the greater of the bucket prefix and the in-bucket
prefix.  Every step is a partitioned window, a partial aggregation or an
equi-join on the bucket key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths, finest first, in units of the time column: one millisecond of
# arrival time, one second, one minute.  The coarsest level is scanned whole.
DEFAULT_WIDTHS = (1, 1_000, 60_000)


def running_max(
    df: DataFrame,
    time_col: str,
    tie_cols: Sequence[str],
    value: Column,
    out_col: str,
    inclusive: bool = False,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    _level: int = 0,
) -> DataFrame:
    """Add ``out_col``: max of ``value`` over rows before each row in the order
    (time_col, *tie_cols); with ``inclusive`` the row itself counts too.

    Null when no earlier row has a non-null value.
    """
    width = widths[0]
    val = f"_rm_value{_level}"
    bucket = f"_rm_bucket{_level}"
    inside, bmax, before = f"_rm_in{_level}", f"_rm_bmax{_level}", f"_rm_before{_level}"
    d = df.withColumn(val, value).withColumn(bucket, F.floor(F.col(time_col) / F.lit(width)))
    order = [F.col(time_col)] + [F.col(c) for c in tie_cols]
    frame_end = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    d = d.withColumn(inside, F.max(val).over(w_in))

    buckets = d.groupBy(bucket).agg(F.max(val).alias(bmax))
    if len(widths) > 1:
        coarser = [w // width for w in widths[1:]]
        prior = running_max(
            buckets, bucket, [], F.col(bmax), before, inclusive=False, widths=coarser, _level=_level + 1
        )
    else:
        w_all = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        prior = buckets.withColumn(before, F.max(bmax).over(w_all))
    prior = prior.select(bucket, before)
    out = d.join(prior, on=bucket, how="left")
    return out.withColumn(out_col, F.greatest(F.col(inside), F.col(before))).drop(val, bucket, inside, before)
