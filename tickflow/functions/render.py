"""Text forms of rankings: the one-line text record, JSON documents, display numbers.

Numbers in the text record follow the JVM's shortest round-trip double format
(``150.0``, ``5.0E7``, ``1.0E-4``, ``-0.0``): plain notation for magnitudes in
[1e-3, 1e7), computerized scientific notation otherwise, always with a digit
after the point.  Display numbers round the exact binary value half to even
(``0.125`` gives ``0.12``).  Both are produced by small Arrow-batched helpers,
as no JVM function renders them exactly on every runtime.
"""

from __future__ import annotations

import math
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship these helpers to Python workers by value, so executors need no install
# of this package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def java_double_text(x: float | None) -> str | None:
    """Shortest round-trip text of a double in the JVM's ``Double.toString`` layout."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
        exp += 1
    sci_exp = len(digits) + exp - 1
    text = "".join(map(str, digits))
    neg = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if sci_exp >= 0:
            int_part = text[: sci_exp + 1].ljust(sci_exp + 1, "0")
            frac = text[sci_exp + 1 :] or "0"
        else:
            int_part = "0"
            frac = "0" * (-sci_exp - 1) + text
        return f"{neg}{int_part}.{frac}"
    return f"{neg}{text[0]}.{text[1:] or '0'}E{sci_exp}"


@pandas_udf(StringType())
def _java_double_text_udf(values: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else java_double_text(float(v)) for v in values])


def double_text(col: Column | str) -> Column:
    """Column of doubles rendered as ``java_double_text``."""
    c = F.col(col) if isinstance(col, str) else col
    return _java_double_text_udf(c)


def fixed_text(x: float | None, digits: int) -> str | None:
    """Exact binary value rounded half to even to ``digits`` decimals."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None if x is None else "nan"
    return f"{x:.{digits}f}"


@pandas_udf(StringType())
def _fixed2_udf(values: pd.Series) -> pd.Series:
    return pd.Series([None if v is None or pd.isna(v) else fixed_text(float(v), 2) for v in values])


@pandas_udf(StringType())
def _fixed0_udf(values: pd.Series) -> pd.Series:
    return pd.Series([None if v is None or pd.isna(v) else fixed_text(float(v), 0) for v in values])


def display_number(col: Column | str, digits: int) -> Column:
    """Doubles as fixed-point display text with 2 or 0 decimals (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    if digits == 2:
        return _fixed2_udf(c)
    if digits == 0:
        return _fixed0_udf(c)
    raise ValueError("display numbers use 2 or 0 decimals")


def ranking_line(window_start: Column, window_end: Column, entries: Column) -> Column:
    """``RankingResult{windowStart=S, windowEnd=E, entries=[RankingEntry{...}, ...]}``.

    ``entries`` is an array of structs with rank, code, volume_text, amount_text,
    metric_text, trade_count, window_end.
    """
    entry_text = F.transform(
        entries,
        lambda e: F.concat(
            F.lit("RankingEntry{rank="),
            e["rank"].cast("string"),
            F.lit(", code="),
            F.coalesce(e["code"], F.lit("null")),
            F.lit(", volume="),
            e["volume_text"],
            F.lit(", amount="),
            e["amount_text"],
            F.lit(", metric="),
            e["metric_text"],
            F.lit(", count="),
            e["trade_count"].cast("string"),
            F.lit(", windowEnd="),
            e["window_end"].cast("string"),
            F.lit("}"),
        ),
    )
    return F.concat(
        F.lit("RankingResult{windowStart="),
        window_start.cast("string"),
        F.lit(", windowEnd="),
        window_end.cast("string"),
        F.lit(", entries=["),
        F.array_join(entry_text, ", "),
        F.lit("]}"),
    )
