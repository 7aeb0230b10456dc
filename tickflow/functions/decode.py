"""Lenient decoding of raw trade records, as JVM-side column expressions.

A record's value is UTF-8 JSON.  It is parsed once into a VARIANT, which keeps
each value's JSON type, tells an explicit ``null`` apart from a missing key and
keeps 64-bit integers exact.  The six fields the job uses are then coerced the
way a lenient tree-model JSON reader does:

* text fields keep the exact text; a number or boolean gives its JSON text,
  ``null`` gives the text ``"null"``, an array or object gives ``""``;
* number fields take numbers as they are, parse numeric text (a fraction in an
  integer field is truncated), map ``true`` to 1 and ``false``, ``null``, other
  text, arrays and objects to 0.

A record is rejected, with the first reason that applies, when its value is
null (``null_value``), not strict UTF-8 JSON (``not_json``), not an object
(``not_object``), lacks one of the six keys (``missing_key``), or has a price or
volume that is not finite after coercion (``non_finite``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The six keys a trade needs, with the Spark type each one decodes to.
TEXT_FIELDS = ("code", "ask_bid")
DOUBLE_FIELDS = ("trade_price", "trade_volume")
LONG_FIELDS = ("trade_timestamp", "sequential_id")
TRADE_FIELDS = ("code", "trade_price", "trade_volume", "trade_timestamp", "ask_bid", "sequential_id")

DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NON_FINITE_TEXT = r"^\s*[+-]?(NaN|Infinity)\s*$"

REJECT_REASONS = ("null_value", "not_json", "not_object", "missing_key", "non_finite")

TRADE_COLUMNS = (
    "code",
    "trade_price",
    "trade_volume",
    "trade_timestamp",
    "ask_bid",
    "sequential_id",
    "msg_partition",
    "msg_offset",
    "arrival_ms",
)


DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def enable_last_key_wins(spark: SparkSession) -> None:
    """Let JSON objects with a repeated key keep its last value when parsed to VARIANT.

    Spark reads this session setting whenever it (re)plans a parse, not only
    when the DataFrame is built, so decoding sets it on the session and leaves
    it set.  It only changes parsing of objects with repeated keys, which would
    otherwise fail to parse.
    """
    if spark.conf.get(DUPLICATE_KEYS_CONF, "false").lower() != "true":
        spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def _kind(name: str) -> Column:
    """JSON kind of a field's value: missing, null, string, boolean, number or container."""
    schema = F.col(f"_t_{name}")
    return (
        F.when(schema.isNull(), F.lit("missing"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT") | schema.startswith("ARRAY"), F.lit("container"))
        .otherwise(F.lit("number"))
    )


def _is_container(name: str) -> Column:
    schema = F.col(f"_t_{name}")
    return schema.startswith("OBJECT") | schema.startswith("ARRAY")


def _as_text(name: str) -> Column:
    """Text field: the text itself; a number or boolean as JSON text; null as "null";
    an array or object as "".  A variant drops a number's trailing zeros and exponent,
    so a number's text comes from the record."""
    sub = F.col(f"_s_{name}")
    raw = F.from_json(F.col("value").cast("string"), ", ".join(f"{n} string" for n in TEXT_FIELDS))
    return (
        F.when(F.is_variant_null(sub), F.lit("null"))
        .when(_is_container(name), F.lit(""))
        .when(_kind(name) == "number", raw[name])
        .otherwise(F.try_variant_get(sub, "$", "string"))
    )


def _text_of(name: str) -> Column:
    """The text of a field that holds a JSON string, else null."""
    return F.when(_kind(name) == "string", F.try_variant_get(F.col(f"_s_{name}"), "$", "string"))


def _as_double(name: str) -> Column:
    """Number field as double.  The variant cast parses numeric text and maps
    true to 1; everything it cannot convert gives 0, and so does text in other forms
    than decimal, which the cast would take ("1.5d", "0x1p3")."""
    usable = F.coalesce(_text_of(name).rlike(DECIMAL_TEXT), F.lit(True))
    return F.coalesce(F.when(usable, F.try_variant_get(F.col(f"_s_{name}"), "$", "double")), F.lit(0.0))


def _as_long(sub: Column) -> Column:
    """Number field as bigint: integers exact, fractions truncated, else 0."""
    whole = F.regexp_extract(F.try_variant_get(sub, "$", "string"), r"^\s*([+-]?[0-9]+)\.[0-9]*\s*$", 1)
    return F.coalesce(
        F.try_variant_get(sub, "$", "bigint"),
        whole.try_cast("bigint"),
        F.try_variant_get(sub, "$", "decimal(38,6)").try_cast("bigint"),
        F.try_variant_get(sub, "$", "double").try_cast("bigint"),
        F.lit(0).cast("bigint"),
    )


def _is_finite(name: str) -> Column:
    """False for a number field that overflows a double or spells out NaN or Infinity."""
    c = F.col(name)
    named = F.coalesce(_text_of(name).rlike(NON_FINITE_TEXT), F.lit(False))
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))) & ~named


def _parsed(records: DataFrame) -> DataFrame:
    enable_last_key_wins(records.sparkSession)
    text = F.col("value").cast("string")
    v = F.when(F.is_valid_utf8(text), F.try_parse_json(text))
    subs = [F.try_variant_get(F.col("_v"), f"$.{n}", "variant").alias(f"_s_{n}") for n in TRADE_FIELDS]
    # Each value's type is looked up once here; the coercions ask for it several times.
    types = [F.schema_of_variant(F.col(f"_s_{n}")).alias(f"_t_{n}") for n in TRADE_FIELDS]
    parsed = records.select("*", v.alias("_v"), text.rlike(r"^[ \t\r\n]*\{").alias("_is_object"))
    return parsed.select("*", *subs).select("*", *types)


def parse_records(records: DataFrame, with_coercions: bool = False, keep_value: bool = True) -> DataFrame:
    """Add decoding columns to raw records (msg_partition, msg_offset, msg_ts, value).

    Adds ``reason`` (null when the record decodes), the six typed trade fields
    and ``arrival_ms``; with ``with_coercions`` also ``coerced_fields``, how many
    of the six keys carried a value of the wrong JSON type (null counts).
    ``keep_value`` carries the raw bytes along (needed to quarantine rejects).
    Narrow: no shuffle.
    """
    parsed = _parsed(records.select("msg_partition", "msg_offset", "msg_ts", "value"))
    values = (
        [_as_text(n).alias(n) for n in TEXT_FIELDS]
        + [_as_double(n).alias(n) for n in DOUBLE_FIELDS]
        + [_as_long(F.col(f"_s_{n}")).alias(n) for n in LONG_FIELDS]
    )
    missing = F.lit(False)
    for n in TRADE_FIELDS:
        missing = missing | F.col(f"_s_{n}").isNull()
    extra = []
    if with_coercions:
        expected = {n: "string" for n in TEXT_FIELDS} | {n: "number" for n in DOUBLE_FIELDS + LONG_FIELDS}
        coerced = sum((_kind(n) != F.lit(kind)).cast("int") for n, kind in expected.items())
        extra.append(coerced.alias("coerced_fields"))
    out = parsed.select("*", *values, *extra, missing.alias("_missing"))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~F.col("_is_object"), F.lit("not_object"))
        .when(F.col("_missing"), F.lit("missing_key"))
        .when(~(_is_finite("trade_price") & _is_finite("trade_volume")), F.lit("non_finite"))
    )
    out = out.withColumn("reason", reason).withColumn("arrival_ms", F.unix_millis(F.col("msg_ts")))
    out = out.drop(*[c for c in out.columns if c.startswith("_")])
    if not keep_value:
        out = out.drop("value")
    # Emit the decoded row through a generator: filters on ``reason`` or on the
    # decoded fields then stay above it instead of being pushed below, where the
    # optimizer would inline the JSON parse into every predicate.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def parse_once(records: DataFrame) -> DataFrame:
    """``parse_records`` with whole-row repeats removed afterwards.

    Only rejected records keep their raw bytes, so no accepted record's JSON is shuffled.
    """
    value = F.when(F.col("reason").isNotNull(), F.col("value"))
    return parse_records(records).withColumn("value", value).dropDuplicates(["msg_partition", "msg_offset"])


def decode(records: DataFrame) -> DataFrame:
    """Accepted records as typed trades (TRADE_COLUMNS).  Narrow: no shuffle."""
    return parse_records(records, keep_value=False).where(F.col("reason").isNull()).select(*TRADE_COLUMNS)


def rejects(records: DataFrame) -> DataFrame:
    """Rejected records with their raw bytes and the reason for rejecting them."""
    return parse_records(records).where(F.col("reason").isNotNull()).select(
        "msg_partition", "msg_offset", "msg_ts", "value", "reason"
    )
