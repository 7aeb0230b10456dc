"""Corpus reports: each takes (spark, folder) and reads whole tables of that folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.curve_shards import curve_shards
from tickflow.llm.exact_dedup import exact_duplicates
from tickflow.llm.licenses import license_digests
from tickflow.llm.neighbours import nearest_neighbours
from tickflow.llm.packing import pack_documents
from tickflow.llm.page_text import extract_main_text
from tickflow.llm.pieces import decode_pieces, encode_texts, load_model
from tickflow.llm.quality import quality_scores
from tickflow.llm.repeats import remove_repeated_passages
from tickflow.llm.secret_sources import leaks_by_source
from tickflow.llm.secrets import secret_digests
from tickflow.llm.shingle_join import similar_documents
from tickflow.sources.tables import read_table


def secret_places(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and their places."""
    return secret_digests(read_table(spark, folder, "documents"))


def leaking_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, its documents, those with a secret, and its different secrets."""
    return leaks_by_source(read_table(spark, folder, "documents"))


def similar_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by three quarters of their five-word runs."""
    return similar_documents(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of a few permitted lengths."""
    return pack_documents(read_table(spark, folder, "documents"))


def identical_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts and the document each group keeps."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the passages of 200 bytes or more removed that occur elsewhere."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"), min_bytes=200)
    length = F.octet_length("kept") + F.col("n_removed")
    return cut.select("doc_id", length.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_digests(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of all documents along a Hilbert curve through their metadata."""
    return curve_shards(read_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def encoded_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """SentencePiece encoding of every document, and the digest of the text that it decodes to.

    ``model`` defaults to the 32k model in TOKENIZER_DIR.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = load_model(spark, model)
    decoded = decode_pieces(encode_texts(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    digest = F.sha2("text", 256).alias("decoded_sha256")
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", digest)
