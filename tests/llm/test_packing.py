import random

import numpy as np

from tests.llm.made import ODD, prose, table
from tickflow.llm.packing import best_fit, pack_documents


def test_pieces_add_up_and_sequences_hold_them(spark):
    rng = random.Random(8)
    texts = [*ODD, *[prose(rng, rng.randint(1, 300)) for _ in range(300)], "  " + prose(rng, 1000) + "\n\n"]
    rows = pack_documents(table(spark, texts), capacities=(64, 128, 256), pack_bytes=20_000).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        assert "".join(r["text"] for r in sorted(by_doc[i], key=lambda r: r["piece"])) == (text or "")
    loose = by_sequence.pop(None)
    assert {r["doc_id"] for r in loose} == {i for i, t in enumerate(texts) if not (t or "").strip(" \n\t")}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["position"])
        ends = np.cumsum([len(r["text"].strip(" \n\t").split()) for r in pieces])
        assert [r["position"] for r in pieces] == [0, *ends[:-1].tolist()]
        smaller = [c for c in (64, 128, 256) if c < pieces[0]["capacity"]]
        assert ends[-1] <= pieces[0]["capacity"] and all(ends[-1] > c for c in smaller)


def test_empty_table_and_tight_fill(spark):
    assert pack_documents(table(spark, [])).count() == 0
    lengths = np.random.default_rng(0).integers(1, 700, 5000)
    bins, sizes = best_fit(lengths, (256, 512, 1024), 16)
    filled = np.bincount(bins, lengths)
    assert (filled <= sizes).all()
    assert filled.sum() / sizes.sum() > 0.98
