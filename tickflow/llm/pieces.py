"""SentencePiece encoding and decoding of whole texts.

The model file is read once and shipped to the tasks.  Long texts are cut into chunks
that tasks encode independently.  A cut is made only at a single space between two
words: no piece of the vocabulary spans one, so the chunks' pieces, put together, are
those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickflow.params import materialize

#: Texts of more bytes are cut, into chunks of about so many characters.
CHUNK = 32_768
#: Characters encoded at once.
BATCH = 1 << 20
_CUT = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def load_model(spark: SparkSession, path: str) -> bytes:
    """The model file as bytes, read from a local path or any storage that Spark reads.

    Raises ValueError where chunks would not be exact: a piece that spans words.
    """
    if "://" in path:
        model = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    else:
        with open(path, "rb") as file:
            model = file.read()
    processor = SentencePieceProcessor(model_proto=model)
    if any("▁" in processor.id_to_piece(i).lstrip("▁") for i in range(processor.get_piece_size())):
        raise ValueError("the vocabulary has pieces that span words, so texts cannot be cut at spaces")
    return model


def cut_text(text: str, size: int) -> list[str]:
    """Chunks of at least ``size`` characters that join with single spaces to the text."""
    chunks, start = [], 0
    while cut := _CUT.search(text, min(start + size, len(text))):
        chunks.append(text[start : cut.start()])
        start = cut.end()
    return [*chunks, text[start:]]


def _encoded(rows: DataFrame, model: bytes) -> DataFrame:
    """(first column, part, pieces) of (first column, part, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            low, size, texts = 0, 0, []
            for row, text in enumerate(batch.column(2)):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BATCH or row + 1 == len(batch):
                    pieces = pa.array(processor.encode(texts, num_threads=1), pa.list_(pa.int32()))
                    held = batch.slice(low, len(texts))
                    yield pa.RecordBatch.from_arrays([held.column(0), held.column(1), pieces], names)
                    low, size, texts = row + 1, 0, []

    names = [rows.columns[0], "part", "pieces"]
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{names[0]}` {kind}, part int, pieces array<int>")


def encode_texts(docs: DataFrame, model: bytes, *, chunk: int = CHUNK) -> DataFrame:
    """doc_id and pieces (vocabulary numbers) of every whole text.

    Null and empty texts have no pieces; repeated rows get one result row each; an
    empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.lit(0).alias("part"), text.alias("text"))
    long = F.octet_length("text") > chunk
    short = _encoded(rows.where(~long), model).select("doc_id", "pieces")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunks = cut_text(batch.column(2)[row].as_py(), chunk)
                own = [batch.column(c).slice(row, 1).take(pa.array([0] * len(chunks))) for c in (0, 1)]
                parts = pa.array(range(len(chunks)), pa.int32())
                yield pa.RecordBatch.from_arrays([*own, parts, pa.array(chunks)], ["doc_id", "row", "part", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = rows.where(long).select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    chunks = materialize(numbered.mapInArrow(cut, f"doc_id {kind}, row long, part int, text string"))
    chunks = chunks.select(F.struct("doc_id", "row").alias("key"), "part", "text").repartition("key", "part")
    joined = _encoded(chunks, model).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("part", "pieces"))).alias("parts"))
    return short.union(joined.select("key.doc_id", F.flatten("parts.pieces")))


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of (doc_id, pieces) with their text; null or no pieces give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                texts = [processor.decode(p) if p else "" for p in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "pieces", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "pieces").mapInArrow(run, f"doc_id {kind}, pieces array<int>, text string")
