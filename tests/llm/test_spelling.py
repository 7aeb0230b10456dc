import random
from collections import Counter

import pytest

from tests.llm.made import ODD, table
from tickflow.llm.spelling import document_words, near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    """Brute force: exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    return out


@pytest.mark.parametrize("least", [2, 7])
def test_variants_equal_brute_force(spark, least):
    rng = random.Random(9)
    words = Counter()
    for _ in range(40):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(least, least + 4)))
        words[word] += rng.choice([1, 3, 40, 900])
        for _ in range(12):
            i = rng.randrange(len(word) + 1)
            words[word[:i] + rng.choice(["", "a", "ü"]) + word[i + rng.randint(0, 1) :]] += rng.randint(1, 5)
    rows = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)] + [(None,)], "word string")
    got = {r["word"]: r for r in spelling_variants(rows, min_length=least, min_count=2, ratio=4).collect()}
    want = expected({w: n for w, n in words.items() if n >= 2 and len(w) >= least}, 4)
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == want
    for word, row in got.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        assert row["root"] == root


def test_words_of_texts(spark):
    docs = table(spark, [*ODD, "Don't ÉTÉ naïve_Word a1b"])
    words = [r["word"] for r in document_words(docs).where("doc_id = 9").collect()]
    assert words == ["don", "t", "ÉtÉ", "naïve", "word", "a", "b"]
    assert document_words(docs).where("doc_id < 3").count() == 0
    assert spelling_variants(document_words(docs.where("false"))).count() == 0


def test_pairs_come_in_both_directions(spark):
    words = spark.createDataFrame([("sentence", 5), ("sentense", 1), ("sentences", 2), ("other", 9)], "word string, n long")
    pairs = {(r["word"], r["near"]) for r in near_words(words).collect()}
    assert pairs == {("sentence", "sentense"), ("sentense", "sentence"), ("sentence", "sentences"), ("sentences", "sentence")}
