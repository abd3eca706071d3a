"""The operators applied to the corpus tables, one function of ``(spark, base_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..tables import read_table
from . import (archives, exact_copies, near_documents, near_vectors, packing, paragraphs, personal_data, phrases, quality, secrets, spans,
               subwords, token_files)


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """True for the third of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, from 0 to 1; the labels of held-out documents are not learned from."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def subword_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's subword ids and of the text decoded from them."""
    path = vocabulary("word_bpe_49k.json")
    coded = subwords.decode_texts(subwords.encode_texts(read_table(spark, base_dir, "documents"), path), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))
    kinds = ["email", "ip", "card", "phone"]
    all_spans = F.col("personal_spans")
    return found.select("doc_id", *(spans.count_of(all_spans, k).alias(f"n_{k}") for k in kinds),
                        spans.digest(spans.of_kinds(all_spans, kinds)).alias("base_sha256"), spans.listed(all_spans).alias("spans"))


def exact_document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies.exact_copies(read_table(spark, base_dir, "documents"))


def secrets_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document, scanned into a new ledger."""
    found = secrets.scan_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"), scratch_path(spark, "secrets-ledger"))
    all_spans = F.col("secret_spans")
    return found.select("doc_id", *(spans.count_of(all_spans, r.kind).alias(f"n_{r.kind}") for r in secrets.RULES),
                        spans.digest(all_spans).alias("base_sha256"), spans.listed(all_spans).alias("spans"))


def archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages written as web archives and read back: digest, record type and what a revisit refers to."""
    path = scratch_path(spark, "archives")
    archives.write_archives(read_table(spark, base_dir, "pages"), path)
    digest = F.coalesce(archives.base32(F.sha1("payload")), F.regexp_replace("payload_digest", "^sha1:", ""))
    return archives.read_archives(spark, path).select(
        archives.page_of_record(F.col("record_id")).alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        "record_type", archives.page_of_record(F.col("refers_to")).alias("refers_to"))


def near_document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    return near_documents.near_duplicates(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The paragraphs that recur in the documents, and which of them to remove."""
    return paragraphs.repeated_paragraphs(read_table(spark, base_dir, "documents"))


def near_vector_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with the number of near vectors of its label and the smallest id among them."""
    return near_vectors.near_vectors(read_table(spark, base_dir, "embeddings"))


def phrases_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 most characteristic phrases of each language."""
    return phrases.characteristic_phrases(read_table(spark, base_dir, "documents"))


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of all documents written to binary files and looked up there again: position, number and checksum."""
    docs, path = read_table(spark, base_dir, "documents"), scratch_path(spark, "token-files")
    token_files.write_token_files(docs, vocabulary("word_bpe_49k.json"), path)
    return token_files.read_token_files(docs, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
