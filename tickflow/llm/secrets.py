"""Secrets in texts, found once per distinct text and rule version.

Every version of a text is addressed by its content.  A ledger table remembers, for
each content address, which rule versions have read it and what they found.  A scan
reads only texts that some current rule version has not seen, appends to the ledger,
and joins the findings back to all rows that hold the text.  Rules are Java regular
expressions run by Spark itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickflow.params import new_work_dir


@dataclass(frozen=True)
class SecretRule:
    """A pattern and the least length of one of its groups; ``version`` rises with any change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: In the order in which findings at one place are listed.
RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("bearer", r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("forge_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_login", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,64}:[^\s:/@]{3,64}@"),
)
BASE_KINDS = ("assign", "access", "hex")


def _pieces(text: Column, rule: SecretRule, order: int) -> Column:
    """Per match of a rule: the length of the text before it since the last match, and its own."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    valued = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    matches = F.transform(
        found,
        lambda match, i: F.struct(
            F.lit(order).alias("rule"),
            i.alias("at"),
            F.get(gaps, i).alias("gap"),
            F.char_length(match).alias("length"),
            (F.char_length(F.get(valued, i)) >= rule.least).alias("holds"),
        ),
    )
    return F.when(text.rlike(rule.pattern), matches)


def scan_texts(blobs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Findings of (blob, text, pending): blob, the rules that read it, found array<rule, start, end>.

    Places are code points, the end exclusive.  Only the rules named in ``pending`` run.
    """
    none = F.expr("cast(array() as array<struct<rule:int,at:int,gap:int,length:int,holds:boolean>>)")
    text = F.col("text")
    hits = F.concat(
        *[
            F.coalesce(F.when(F.array_contains("pending", rule.key), _pieces(text, rule, k)), none)
            for k, rule in enumerate(rules)
        ]
    )
    along = Window.partitionBy("blob", "hit.rule").orderBy("hit.at")
    start = F.sum(F.col("hit.gap") + F.col("hit.length")).over(along) - F.col("hit.length")
    place = F.struct(start.alias("start"), F.col("hit.rule").alias("rule"), (start + F.col("hit.length")).alias("end"))
    return (
        blobs.select("blob", "pending", F.explode_outer(hits).alias("hit"))
        .select("blob", "pending", F.when(F.col("hit.holds"), place).alias("place"))
        .groupBy("blob")
        .agg(F.first("pending").alias("rules"), F.array_sort(F.collect_list("place")).alias("places"))
        .select(
            "blob",
            "rules",
            F.transform(
                "places",
                lambda p: F.struct(
                    F.get(F.array(*[F.lit(r.key) for r in rules]), p["rule"]).alias("rule"),
                    p["start"].alias("start"),
                    p["end"].alias("end"),
                ),
            ).alias("found"),
        )
    )


def scan_secrets(
    versions: DataFrame,
    ledger: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: tuple[SecretRule, ...] = RULES,
) -> DataFrame:
    """Scan every text not yet in ``ledger`` and return (id, blob, found) for all rows.

    ``ledger`` is a Parquet folder on shared storage, made on first use; a run that
    finds everything there scans nothing.  An append is committed as a whole, so an
    interrupted run is simply repeated.  Null texts count as empty; repeated rows and
    copies get the same findings; an empty table gives an empty result.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = versions.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    current = F.array(*[F.lit(rule.key) for rule in rules])
    schema = "blob binary, rules array<string>, found array<struct<rule:string,start:bigint,end:bigint>>"
    nothing = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])
    nothing.write.mode("append").parquet(ledger)
    known = spark.read.schema(schema).parquet(ledger)
    if known.isEmpty():
        blobs = rows.groupBy("blob").agg(F.first("text").alias("text")).withColumn("pending", current)
    else:
        # Addresses alone decide what is unseen.  Their written list has a known size, so if
        # it is short, Spark sends it to the texts, and known texts are not moved.
        seen = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        pending = F.array_except(current, F.coalesce("seen", F.array().cast("array<string>")))
        unseen = rows.select("blob").distinct().join(seen, "blob", "left").select("blob", pending.alias("pending"))
        listed = new_work_dir(spark, "unseen-texts")
        unseen.where(F.size("pending") > 0).write.parquet(listed)
        texts = rows.join(spark.read.schema("blob binary, pending array<string>").parquet(listed), "blob")
        blobs = texts.groupBy("blob").agg(F.first("text").alias("text"), F.first("pending").alias("pending"))
    scan_texts(blobs, rules).write.mode("append").parquet(ledger)

    # Findings of rule versions that are no longer current stay in the ledger but are not reported.
    rank = F.array_position(current, F.col("f.rule"))
    kind = F.get(F.array(*[F.lit(rule.kind) for rule in rules]), rank.cast("int") - 1)
    current_finds = (
        spark.read.schema(schema)
        .parquet(ledger)
        .where(F.size("found") > 0)
        .select("blob", F.explode("found").alias("f"))
        .where(rank > 0)
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("f.start", rank.alias("rank"), "f.end", kind.alias("kind")))).alias("found"))
    )
    empty = F.expr("cast(array() as array<struct<start:bigint,rank:bigint,end:bigint,kind:string>>)")
    return rows.select("id", "blob").join(current_finds, "blob", "left").select(
        F.col("id").alias(id_column),
        "blob",
        F.transform(
            F.coalesce("found", empty),
            lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")),
        ).alias("found"),
    )


def secret_digests(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Per document: counts of the base kinds, the digest of their places, and all places as text."""
    found = scan_secrets(docs, ledger or new_work_dir(docs.sparkSession, "secret-ledger"))

    def listed(places: Column) -> Column:
        return F.array_join(F.transform(places, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda f: f["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        F.lower(F.hex("blob")).alias("blob"),
    )


def drop_secret_holders(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text holds no secret, with all their columns."""
    found = scan_secrets(docs, ledger or new_work_dir(docs.sparkSession, "secret-ledger"))
    blobs = found.where(F.size("found") > 0).select(F.col("blob").alias("_blob")).distinct()
    digest = F.unhex(F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")), 256))
    return docs.join(blobs, digest == blobs["_blob"], "left_anti")
