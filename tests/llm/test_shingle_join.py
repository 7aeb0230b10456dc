import random
import re

import numpy as np
import pytest

from tests.llm.made import ODD, prose, table
from tickflow.llm import shingle_join
from tickflow.llm.graph import connected_components
from tickflow.llm.shingle_join import drop_near_duplicates, similar_documents
from tickflow.llm.signature_tree import link_groups, signature


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    name = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = [low if n == high else n for n in name]
    return {(i, len(s), name[i]) for i, s in enumerate(sets)}


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def corpus(rng):
    passage = prose(rng, 60)
    texts = [*ODD, "One TWO three four", "one two three four", "a"]
    for size in (12, 40, 200, 900):
        for _ in range(12):
            base = prose(rng, size)
            texts += [base, *[edited(rng, base, k) for k in range(1, max(3, size // 15), max(1, size // 80))]]
            texts.append(f"{prose(rng, size)} {passage} {prose(rng, 5)}")
    crowd = prose(rng, 150)
    return texts + [edited(rng, crowd, rng.randint(0, 6)) for _ in range(120)]


@pytest.mark.parametrize(("common", "tile"), [(256, 4_000_000), (20, 3_000)])
def test_classes_equal_brute_force(spark, monkeypatch, common, tile):
    """Also with so small limits that crowds and tiled clusters occur."""
    monkeypatch.setattr(shingle_join, "COMMON", common)
    monkeypatch.setattr(shingle_join, "PIVOTS", 4)
    texts = corpus(random.Random(3))
    got = {tuple(r) for r in similar_documents(table(spark, texts), tile=tile).collect()}
    assert got == expected(texts)


def test_exactly_three_quarters_links(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[:11]), " ".join(words[1:12]), " ".join(words[20:28]), " ".join(words[20:27]), " ".join(words[20:26])]
    rows = {r["doc_id"]: r["component_id"] for r in similar_documents(table(spark, texts)).collect()}
    assert rows == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_one_of_each_class_stays(spark):
    texts = corpus(random.Random(4))[:80]
    docs = table(spark, texts).withColumnRenamed("lang", "key").withColumnRenamed("source", "id")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {name for _, _, name in expected(texts)}
    assert similar_documents(table(spark, [])).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(6, 90)]
    rows = connected_components(spark.createDataFrame([*path, *star, (3, 3), (2, 1), (1, 2)], "a long, b long")).collect()
    assert len(rows) == 61 + 85 + 2
    assert {r["component"] for r in rows} == {100, 5, 1}


def test_tree_finds_the_links_of_all_pairs():
    rng = np.random.default_rng(2)
    sets = []
    for _ in range(60):
        base = rng.integers(0, 2**63, 80).astype(np.uint64)
        sets += [np.unique(np.concatenate([base[k:], rng.integers(0, 2**63, k).astype(np.uint64)])) for k in range(0, 30, 7)]

    def linked(i, j):
        both = len(np.intersect1d(sets[i], sets[j]))
        return 100 * both >= 75 * (len(sets[i]) + len(sets[j]) - both)

    group = link_groups(np.array([signature(s, 256) for s in sets]), np.array([len(s) for s in sets]), 75, linked)
    for i in range(len(sets)):
        for j in range(i):
            assert not linked(i, j) or group[i] == group[j]
    assert len(set(group.tolist())) >= 60


def test_sets_that_share_only_common_shingles_meet(spark):
    """The longer set has enough rare shingles of its own to fill all its keys."""
    common, own = list(range(0, 64, 2)), list(range(1, 33, 2))
    sketches = [common] * 300 + [sorted(common[:16] + own)]
    sets = spark.createDataFrame([(i, 400, s, bytes(8)) for i, s in enumerate(sketches)], "id long, n long, sketch array<long>, bits binary")
    met = connected_components(shingle_join._candidates(sets, 75)).collect()
    assert {r["node"] for r in met if r["component"] == 0} == set(range(301))


def test_rows_without_an_identifier_stay(spark):
    rows = [(None, "one two three four five six"), (None, None), (1, "one two three four five six"), (2, "one two three four five six")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 0, 1]
