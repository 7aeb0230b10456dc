"""Spelling variants: words of a corpus grouped under their common form.

Two words are near if they differ by one inserted, deleted or replaced character.  The
shorter word is cut into two chunks, its halves: a single edit leaves one of them whole,
where it was or shifted by one place.  The longer word offers its grams at those places,
so near words meet in an equality join, in which a quarter of the other half, also left
whole by the edit, takes part to keep common word stems apart.  Pairs that meet are
verified by their edit distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.params import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def document_words(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of letters of every text, A-Z in lower case: one row (id, word) per occurrence.

    Null texts have none.
    """
    runs = F.regexp_extract_all(F.translate(text_column, UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_column).alias(id_column), F.explode(runs).alias("word"))


def _signatures(word: Column, length: Column, shift: Column) -> Column:
    """What an edit can leave of a word of ``length`` letters: a half and a quarter of the other half.

    ``word`` has ``shift`` letters more; what stands behind the edit is then shifted as well.
    """
    half = F.floor(length / 2).cast("int")
    early, late = F.floor(half / 2).cast("int"), (half + F.floor((length - half) / 2)).cast("int")

    def part(start: Column, end: Column) -> Column:
        return F.substring(word, start + 1, end - start)

    zero, end = F.lit(0), length + shift
    first, second = part(zero, half), part(half + shift, end)
    left = [
        (first, part(half, late)),
        (first, part(late + shift, end)),
        (second, part(zero, early)),
        (second, part(early + shift, half + shift)),
    ]
    return F.array(*[F.xxhash64(F.lit(i), length, chunk, rest) for i, (chunk, rest) in enumerate(left)])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words one edit apart, each in both directions: word, n, near, near_n.

    ``words`` has distinct words of two letters or more in ``word`` and a number in ``n``.
    """
    size = F.char_length("word")
    chunks = words.select("word", "n", F.explode(_signatures(F.col("word"), size, F.lit(0))).alias("key"))
    grams = [
        words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(_signatures(F.col("word"), size - shift, F.lit(shift))).alias("key"))
        for shift in (0, 1)
    ]
    longer = F.char_length("near") > F.char_length("word")
    met = chunks.join(grams[0].unionByName(grams[1]), "key").where(longer | (F.col("word") < F.col("near")))
    pairs = met.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def spelling_variants(words: DataFrame, *, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Each word with the form it is a variant of: word, form, root, n, n_near, form_n.

    ``words`` has one row per occurrence in ``word``; null is none.  Words of fewer than
    ``min_length`` letters or ``min_count`` occurrences take no part.  ``form`` is the most
    frequent near word (of equals the first in code-point order) if it is at least ``ratio``
    times as frequent, else null.  ``root`` follows the forms to the last one.
    """
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = materialize(counted.where(F.col("n") >= min_count))
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    usual = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    found = materialize(
        counted.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    # Each form is ratio times as frequent as its variant, which bounds the way to the root.
    most = found.agg(F.max("form_n")).first()[0] or 1
    steps = math.ceil(math.log(most, ratio)) + 1 if most > 1 else 0
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(steps, 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
