"""Which sources leak credentials: documents with secrets and different secrets per source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns of secrets, each with the group that holds the secret itself.
PATTERNS = (
    # A quoted value of 8 or more characters assigned to a name that ends in one of these words.
    (r"""(?i:token|secret|password|api[_-]?key)["']?\s*[=:]\s*(["'])([^"'\s]{8,})\1""", 2),
    # The identifier of a cloud access key.
    (r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])", 0),
    # A private key block, from its first line through its last.
    (r"(?s)-----BEGIN ([^\n-]*PRIVATE KEY)-----.*?-----END \1-----", 0),
)


def _secrets(text: Column) -> Column:
    """Digests of the different secrets in a text."""
    found = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for pattern, group in PATTERNS]
    return F.array_distinct(F.transform(F.concat(*found), lambda secret: F.unhex(F.sha2(secret, 256))))


def leaks_by_source(docs: DataFrame) -> DataFrame:
    """source, documents, leaking_documents and distinct_secrets, one row per source.

    Secrets are equal if their text is, whatever their kind; copies of a document add none.
    A null source is one of its own, and a null text holds no secret.  An empty table gives
    an empty result.  Texts stay in place: only digests of secrets are shuffled.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("source", F.posexplode_outer(_secrets(text)).alias("at", "secret"))
    return rows.groupBy("source").agg(
        F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("documents"),
        F.count_if(F.col("at") == 0).alias("leaking_documents"),
        F.count_distinct("secret").alias("distinct_secrets"),
    )
