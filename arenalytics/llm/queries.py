"""Corpus jobs over the tables of a lake folder.

Every job is ``job(spark, lake_root) -> DataFrame`` and covers its whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenalytics.llm import (
    licenses, lines, mixing, neighbours, packing, pages, quality, token_counts, toxicity, vector_codes, web_archives,
)
from arenalytics.llm.near_duplicates import near_duplicate_groups as near_duplicates_of
from arenalytics.operators.joins import null_safe_join
from arenalytics.session import delete_on_exit, fresh_dir, materialize
from arenalytics.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Which documents state a license, where, and which one."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition figures of every document and whether the quality rules keep it."""
    profiles = quality.repetition_profiles(read_table(spark, root, "documents"))
    return profiles.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "dup_line_share", "dup_ngram_excess",
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mix of all sources takes from every document."""
    plan = mixing.mixture_plan(read_table(spark, root, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source",
        F.get("places", F.lit(0))["position"].alias("position"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens, with
    a checksum of its token ids."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.assign_sequences(digests).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    vocabulary = token_counts.unigram_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, root, "documents"), vocabulary)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector, by inner product."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates_of(read_table(spark, root, "documents"), shingle_words=4)


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the line runs that an earlier place already has."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, without what its site repeats."""
    texts = pages.extract_main_text(read_table(spark, root, "pages"), text_col="text")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~toxicity.in_held_out_fold(F.col("doc_id")))
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scores.select(
        "doc_id",
        toxicity.in_held_out_fold(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every web page as a record of WARC archives, described from what is read back."""
    folder = fresh_dir(spark, "web_archives")
    index = web_archives.write_archives(read_table(spark, root, "pages"), folder)
    delete_on_exit(spark, folder)
    records = web_archives.described_records(web_archives.read_records(index, folder))
    return records.select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url",
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Eight-byte codes of all vectors, their errors, and the error of each label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, root, "embeddings"), keep=["label"])
    codes = materialize(codes)
    numbers = ",".join(str(x) for book in books for entry in book.tolist() for x in entry)
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest())
    return null_safe_join(codes, by_label, ["label"]).select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256")
    )
