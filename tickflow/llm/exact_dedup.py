"""Exact duplicates by a tree merge of digest runs.

Rows are dealt into runs by their identifier.  Each run reduces its digests to one
row with the identifier to retain and a count; then, level by level, ``fan_in`` runs
meet and are merged the same way until each digest has one row.  The answer goes back
down: from the digest to its runs, from a run to its rows.  So no task ever sees more
than ``fan_in`` partial rows of a text however many copies it has, and nothing but
digests, lengths and identifiers is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.params import materialize


def exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", fan_in: int = 8
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; null counts as empty.  A digest match is verified
    by the byte length, which is part of every merge key.  Of equal texts the largest
    identifier stays.  Where rows repeat an identifier with the same text, one of them
    is kept.  A group whose identifiers are all null keeps one row, with a null keep_id.
    An empty table gives an empty result.
    """
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = max(1, math.ceil(math.log(max(width, 2), fan_in)))
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_column).alias("id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("bytes"),
            F.pmod(F.xxhash64(id_column), F.lit(fan_in**levels)).cast("int").alias("run"),
        )
    )
    runs = rows.groupBy("digest", "bytes", "run").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    merged = runs
    for _ in range(levels):
        merged = (
            merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("digest", "bytes", "run")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    answers = runs.select("digest", "bytes", "run").join(merged.drop("run"), ["digest", "bytes"])
    repeat = F.row_number().over(Window.partitionBy("digest", "bytes", "run", "id").orderBy("id"))
    return (
        rows.join(answers, ["digest", "bytes", "run"])
        .withColumn("repeat", repeat)
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that exact deduplication keeps, with all their columns."""
    kept = exact_duplicates(docs, id_column=id_column, text_column=text_column).where("kept")
    kept = kept.select(F.col(id_column).alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    digest = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
    once = Window.partitionBy(F.col(id_column), F.col("_row_digest")).orderBy(F.lit(0))
    marked = docs.withColumn("_row_digest", digest)
    same = marked[id_column].eqNullSafe(kept["_kept_id"]) & (marked["_row_digest"] == kept["_kept_digest"])
    return (
        marked.join(kept, same, "left_semi")
        .withColumn("_copy", F.row_number().over(once))
        .where("_copy = 1")
        .select(*docs.columns)
    )
