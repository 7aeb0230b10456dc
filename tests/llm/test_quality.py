import random

import numpy as np
import pyarrow as pa

from tests.llm.made import ODD, prose, table
from tickflow.llm.quality import document_statistics, drop_low_quality, fit_trees, quality_scores, text_statistics
from tickflow.llm.text import WordHasher


def corpus(spark):
    """Made-up prose (label 1) and shouted or repeated junk (label 0)."""
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(600):
        text = prose(rng, rng.randint(20, 200))
        if i % 4 == 0:
            text = text.upper().replace(" ", "!! ") if i % 8 else " ".join(w for w in text.split()[:9] for _ in range(12))
        texts.append(text)
        labels.append((i, int(i % 4 != 0)))
    return table(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_accuracy(spark):
    docs, labels = corpus(spark)
    held = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(held) > 80
    assert np.mean([r["predicted"] == r["quality"] for r in held]) > 0.95


def test_filter_keeps_good_rows_with_their_columns(spark):
    docs, labels = corpus(spark)
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert len(ids & {i for i in range(600) if i % 4}) > 430
    assert len(ids & set(range(0, 600, 4))) < 8


def test_odd_rows_and_missing_labels(spark):
    docs = table(spark, ODD)
    none = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    rows = quality_scores(docs.union(docs), none).collect()
    assert len(rows) == 2 * len(ODD) and {r["score"] for r in rows} == {0.5}
    assert quality_scores(table(spark, []), none).count() == 0


def test_statistics_do_not_depend_on_chunks_or_neighbours(spark):
    rng = random.Random(1)
    texts = [*ODD, *[prose(rng, n) for n in (1, 5, 3000)]]
    together = text_statistics(pa.array(texts), WordHasher())
    alone = np.concatenate([text_statistics(pa.array([t], pa.string()), WordHasher()) for t in texts])
    assert np.allclose(together, alone)
    assert np.allclose(together[texts.index("one two three four")][:3], [np.log1p(18), np.log1p(4), 3.75])
    assert document_statistics(table(spark, texts)).count() == len(texts)


def test_flat_trees_learn_a_rule_of_two_features():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert np.mean((model.score(x[3000:]) > 0.5) == y[3000:]) > 0.95
