"""Replay of the ranking dashboard from the posts it received.

The dashboard keeps one state.  Posts apply in order of (received_at, post_id):
a body that is not valid JSON leaves the state unchanged; a JSON object
replaces the whole state with its keys; any other JSON value empties it.  So
the state after a post is decided by the last *accepted* post at or before it.

``accepted_posts`` parses each body once (VARIANT) and derives the state that
post creates; ``states_after_posts`` finds, for every post, the last accepted
post before it with a skew-safe running maximum over receive order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.operators.prefix import running_max
from tickflow.params import materialize

ENTRY_TYPE = (
    "array<struct<rank:int,code:string,volume:double,amount:double,metric:double,count:bigint,window_end:bigint>>"
)


def _kind(v: Column) -> Column:
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), F.lit("integer"))
        .when(schema.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("integral"))
        .otherwise(F.lit("number"))
    )


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _is_numeric(kind: Column) -> Column:
    return kind.isin("integer", "integral", "number")


def _integer_or_text(v: Column) -> Column:
    """A window bound: a number, or numeric text, as an integer; absent gives 0."""
    kind = _kind(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(kind == "missing", F.lit(0).cast("bigint"))
        .when(_is_numeric(kind), F.coalesce(
            F.try_variant_get(v, "$", "bigint"),
            F.try_variant_get(v, "$", "double").try_cast("bigint"),
        ))
        .when(kind == "string", F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint")))
    )


def _typed(v: Column, kind_ok: Column, dtype: str) -> Column:
    return F.when(kind_ok, F.try_variant_get(v, "$", dtype))


def _entry(e: Column) -> Column:
    """One displayed entry; absent or mistyped fields are null."""
    def num(name: str, dtype: str) -> Column:
        sub = _field(e, name)
        return _typed(sub, _is_numeric(_kind(sub)), dtype).alias(name)

    code = _field(e, "code")
    return F.struct(
        num("rank", "int"),
        _typed(code, _kind(code) == "string", "string").alias("code"),
        num("volume", "double"),
        num("amount", "double"),
        num("metric", "double"),
        num("count", "bigint"),
        num("windowEnd", "bigint").alias("window_end"),
    )


def parse_posts(posts: DataFrame) -> DataFrame:
    """Posts with ``order_ms``, ``_v`` (parsed body or null) and ``is_object``."""
    from tickflow.functions.decode import enable_last_key_wins

    enable_last_key_wins(posts.sparkSession)
    # The parser stops after the first value.  Wrapped in an array and in an object, text
    # after it breaks one of the two or adds an element.
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))), "$", "array<variant>")
    keyed = F.try_parse_json(F.concat(F.lit('{"b":'), "body", F.lit("}")))
    whole = (F.size(listed) == 1) & keyed.isNotNull()
    return (
        posts.withColumn("order_ms", F.unix_millis(F.col("received_at")))
        .withColumn("_v", F.when(whole, F.try_parse_json(F.col("body"))))
        .withColumn("is_object", F.col("_v").isNotNull() & F.col("body").rlike(r"^[ \t\r\n]*\{"))
    )


def post_states(parsed: DataFrame) -> DataFrame:
    """For each post: ``accepted`` and the state it creates when accepted
    (window_start, window_end, entries)."""
    v = F.col("_v")
    obj = F.col("is_object")
    entries_v = _field(v, "entries")
    entries = F.when(
        obj & (_kind(entries_v) == "array"),
        F.transform(F.try_variant_get(entries_v, "$", "array<variant>"), _entry),
    )
    empty = F.array().cast(ENTRY_TYPE)
    return parsed.select(
        "*",
        v.isNotNull().alias("accepted"),
        F.when(obj, _integer_or_text(_field(v, "windowStart"))).otherwise(F.lit(0).cast("bigint")).alias("window_start"),
        F.when(obj, _integer_or_text(_field(v, "windowEnd"))).otherwise(F.lit(0).cast("bigint")).alias("window_end"),
        F.coalesce(entries, empty).cast(ENTRY_TYPE).alias("entries"),
    )


def latest_state(posts: DataFrame) -> DataFrame:
    """One row: the state after all posts (last accepted post); the empty state
    (0, 0, no entries) before any.  A global aggregation, partial per task."""
    states = post_states(parse_posts(posts)).where(F.col("accepted"))
    last = states.agg(
        F.max(F.struct("order_ms", "post_id", "window_start", "window_end", "entries")).alias("_s")
    )
    empty = F.array().cast(ENTRY_TYPE)
    return last.select(
        F.coalesce(F.col("_s.window_start"), F.lit(0).cast("bigint")).alias("window_start"),
        F.coalesce(F.col("_s.window_end"), F.lit(0).cast("bigint")).alias("window_end"),
        F.coalesce(F.col("_s.entries"), empty).alias("entries"),
    )


def states_after_posts(posts: DataFrame) -> DataFrame:
    """Per post: accepted, window_end and entry_count after it, and went_back
    (window_end after smaller than before).

    The last accepted post before each one travels, with the values it sets, inside one
    running maximum over receive order.
    """
    states = materialize(
        post_states(parse_posts(posts)).select(
            "order_ms", "post_id", "accepted", "window_end", F.size("entries").alias("entry_count")
        )
    )
    state = F.struct("order_ms", "post_id", "window_end", "entry_count")
    d = running_max(states, "order_ms", ["post_id"], F.when(F.col("accepted"), state), "_before")
    end_before = F.coalesce("_before.window_end", F.lit(0))
    end = F.when(F.col("accepted"), F.coalesce("window_end", F.lit(0))).otherwise(end_before)
    count = F.when(F.col("accepted"), F.col("entry_count")).otherwise(F.coalesce("_before.entry_count", F.lit(0)))
    return d.select(
        "post_id",
        "accepted",
        end.cast("bigint").alias("window_end"),
        count.cast("int").alias("entry_count"),
        (end < end_before).alias("went_back"),
    )


def post_status() -> Column:
    """First failing check of a parsed post, or "ok"."""
    v = F.col("_v")
    ents = _field(v, "entries")

    def integer(name: str) -> Column:
        number = _is_numeric(_kind(_field(v, name)))
        return number & F.coalesce(F.get_json_object("body", f"$.{name}").rlike(r"^-?\d+$"), F.lit(False))

    arr = F.try_variant_get(ents, "$", "array<variant>")

    def entry_ok(e: Column) -> Column:
        nums = [_is_numeric(_kind(_field(e, n))) for n in ("rank", "volume", "amount", "metric", "count")]
        ok = _kind(_field(e, "code")) == "string"
        for n in nums:
            ok = ok & n
        return (_kind(e) == "object") & ok

    return (
        F.when(v.isNull(), F.lit("not_json"))
        .when(~F.col("is_object"), F.lit("not_object"))
        .when(~(integer("windowStart") & integer("windowEnd")), F.lit("bad_window"))
        .when((_kind(ents) != "array") | ~F.forall(arr, entry_ok), F.lit("bad_entries"))
        .otherwise(F.lit("ok"))
    )


def validate_posts(posts: DataFrame) -> DataFrame:
    """Per post: status (first failing check, or "ok") and repeated (same body
    byte for byte received earlier)."""
    p = parse_posts(posts)
    # First receipt of each body: a partial aggregation, so a body retried many
    # times is never gathered into one task.
    first = p.groupBy("body").agg(F.min(F.struct("order_ms", "post_id")).alias("_first"))
    checked = p.select("post_id", "order_ms", "body", post_status().alias("status")).join(first, on="body", how="left")
    return checked.select(
        "post_id",
        "status",
        (F.struct("order_ms", "post_id") > F.col("_first")).alias("repeated"),
    )


def delivered_rankings(posts: DataFrame) -> DataFrame:
    """Per window with well-formed posts: how many, the first receipt, and the
    (rank, code) pairs that the last one lists."""
    entries = F.try_variant_get(_field(F.col("_v"), "entries"), "$", "array<variant>")
    pairs = F.transform(
        entries,
        lambda e: F.struct(
            F.try_variant_get(e, "$.rank", "double").alias("rank"), F.try_variant_get(e, "$.code", "string").alias("code")
        ),
    )
    return (
        parse_posts(posts)
        .where(post_status() == "ok")
        .select(
            F.try_variant_get("_v", "$.windowStart", "bigint").alias("window_start"),
            F.try_variant_get("_v", "$.windowEnd", "bigint").alias("window_end"),
            "received_at",
            F.struct("received_at", "post_id", pairs.alias("pairs")).alias("_post"),
        )
        .where("window_start is not null and window_end is not null")
        .groupBy("window_start", "window_end")
        .agg(F.count("*").alias("posts"), F.min("received_at").alias("first_received_at"), F.max("_post").alias("_last"))
        .select("window_start", "window_end", "posts", "first_received_at", F.col("_last.pairs").alias("received"))
    )
