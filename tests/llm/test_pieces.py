import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.made import ODD, prose, table
from tickflow.llm.pieces import cut_text, decode_pieces, encode_texts, load_model

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no model file in TOKENIZER_DIR")


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    rng = random.Random(6)
    texts = [*ODD, " a  b\n c ", "x " * 900, "▁ ▁a b", *[prose(rng, n) for n in (3, 300, 2000)]]
    texts.append(prose(rng, 300).replace(" ", "  ") + "\n" + prose(rng, 300).replace(" ", "\n "))
    docs = table(spark, texts)
    model = load_model(spark, PATH)
    encoded = encode_texts(docs.union(docs), model, chunk=500)
    rows = encoded.collect()
    processor = SentencePieceProcessor(model_file=PATH)
    assert len(rows) == 2 * len(texts)
    for r in rows:
        assert r["pieces"] == processor.encode(texts[r["doc_id"]] or "")
    for r in decode_pieces(encoded, model).collect():
        assert r["text"] == processor.decode(processor.encode(texts[r["doc_id"]] or ""))
        assert r["text"] == (texts[r["doc_id"]] or "") or "▁" in r["text"] + texts[r["doc_id"]]
    assert encode_texts(table(spark, []), model).count() == 0


def test_model_is_read_through_spark_too(spark):
    assert load_model(spark, f"file://{PATH}") == load_model(spark, PATH)


def test_cuts_join_to_the_text():
    text = "a b  c d\n e" * 50
    chunks = cut_text(text, 7)
    assert len(chunks) > 20 and " ".join(chunks) == text and all(len(c) >= 7 for c in chunks[:-1])
