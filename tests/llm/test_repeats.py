import hashlib
import random

import pytest

from tests.llm.made import ODD, prose, table
from tickflow.llm.repeats import maximal_repeats, prefix_intervals, remove_repeated_passages, repeated_passages


def covered(texts, size):
    """Brute force: which bytes of each text a window covers that also starts elsewhere."""
    places = {}
    for i, text in enumerate(texts):
        for p in range(len(text) - size + 1):
            places.setdefault(text[p : p + size], []).append((i, p))
    marks = [bytearray(len(t)) for t in texts]
    for found in places.values():
        if len(found) > 1:
            for i, p in found:
                marks[i][p : p + size] = b"\1" * size
    return marks


def expected(texts, size):
    out = []
    for i, (text, mark) in enumerate(zip(texts, covered(texts, size))):
        kept = bytes(b for b, m in zip(text, mark) if not m)
        out.append((i, hashlib.sha256(kept).hexdigest(), sum(mark), len(bytes(mark).replace(b"\0", b" ").split())))
    return out


def found(docs, size, **limits):
    rows = remove_repeated_passages(docs, min_bytes=size, **limits).collect()
    return sorted((r["doc_id"], hashlib.sha256(r["kept"]).hexdigest(), r["n_removed"], r["n_spans"]) for r in rows)


def corpus(rng):
    """Made-up texts that share a passage, near copies, exact copies and texts that repeat themselves."""
    passage, base = prose(rng, 40), prose(rng, 150).split()
    near = []
    for _ in range(12):
        words = list(base)
        words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    shared = [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(15)]
    own = prose(rng, 60)
    return [*ODD, *near, *shared, *[base[0] * 90, "ab" * 300, own + own[5:] + own, passage[:150], "é" * 99 + passage], *[own] * 3]


@pytest.mark.parametrize("size,limits", [(200, {}), (200, {"crowd": 3}), (24, {"scan_bytes": 500})])
def test_removed_bytes_equal_brute_force(spark, size, limits):
    texts = corpus(random.Random(4))
    docs = table(spark, texts).repartition(5)
    assert found(docs, size, **limits) == expected([(t or "").encode() for t in texts], size)


def test_text_longer_than_a_slice_and_repeated_rows(spark):
    rng = random.Random(5)
    part = prose(rng, 30_000)
    texts = [part[:700_000] + prose(rng, 60_000) + part, "short", part[1000:1300]]
    docs = table(spark, texts)
    rows = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    first = len(part[:700_000])
    assert rows[0]["n_removed"] == first + min(len(part), 700_000) and rows[0]["n_spans"] == 2
    assert rows[2]["n_removed"] == 300 and rows[1]["kept"] == b"short"
    twice = docs.where("doc_id = 2")
    assert [r["kept"] for r in remove_repeated_passages(twice.union(twice)).collect()] == [b"", b""]
    assert remove_repeated_passages(docs.where("false")).count() == 0


def test_groups_list_all_occurrences(spark):
    rng = random.Random(6)
    passage = prose(rng, 20)
    texts = [f"{i} {passage} {chr(97 + i) * 3}" for i in range(9)]
    rows = repeated_passages(table(spark, texts), min_bytes=len(passage)).collect()
    longest = max(r["n_bytes"] for r in rows)
    full = {(r["group"], r["doc_id"]) for r in rows if r["n_bytes"] == longest}
    assert len({g for g, _ in full}) == 1 and {d for _, d in full} == set(range(9))


def test_intervals_and_left_extension():
    assert sorted(prefix_intervals([2, 5, 5, 2, 0, 3])) == [(0, 4, 2), (1, 3, 5), (5, 6, 3)]
    texts = [b"1abcdef.", b"2abcdef,", b"3abcd;", b"xyz"]
    got = {(t, s, n, r, o) for t, s, n, r, o in maximal_repeats(texts, 4)}
    assert got == {(0, 1, 6, b"abcdef", b"abcd"), (1, 1, 6, b"abcdef", b"abcd"), (2, 1, 4, b"abcd", None)}
