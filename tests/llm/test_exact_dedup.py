import hashlib
from collections import defaultdict

from tests.llm.made import ODD, table
from tickflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        (d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g
    }


def test_groups_of_all_sizes_and_odd_texts(spark):
    texts = [*ODD, *["hot copy"] * 300, *["pair", "other"] * 2, "Hot copy", "hot copy "]
    docs = table(spark, texts).repartition(7)
    got = {tuple(r) for r in exact_duplicates(docs, fan_in=2).collect()}
    assert got == expected(enumerate(texts))


def test_repeated_rows_leave_one_and_columns_survive(spark):
    docs = table(spark, ["same", "same", "other", None]).withColumnRenamed("lang", "run").withColumnRenamed("source", "digest")
    kept = drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]


def test_empty_table(spark):
    assert exact_duplicates(table(spark, [])).count() == 0
