import random

import corpus_pipeline
from tests.llm.made import ODD, SCHEMA, prose, table


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(11)
    good = [prose(rng, rng.randint(40, 200)) for _ in range(200)]
    junk = [t.upper().replace(" ", "!! ") for t in good[:60]]
    near = good[0].split()
    near[7] = "changed"
    # The credential is made up for the test.
    texts = [*good, *junk, good[1], " ".join(near), prose(rng, 50) + " password=hunter2222", *ODD]
    folder = str(tmp_path)
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200)) for i in range(260)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
    left = {r["doc_id"] for r in docs.collect()}
    assert not left & set(range(200, 260)) and 262 not in left
    assert len(left & {0, 261}) == 1 and len(left & {1, 260}) == 1
    assert len(left & set(range(2, 200))) > 190
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == left


def test_empty_documents(spark, tmp_path):
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
