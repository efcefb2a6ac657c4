"""Jobs over the corpus tables of a folder: ``documents``, ``benchmark``, ``labels`` and ``embeddings``.

Each job applies one operator of this package to its whole table, with production
settings, and returns ids with counts and digests; the operators return texts and spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (byte_dedup, decontaminate, language, line_dedup, near_dedup, pii, quality, spotsigs, substring_dedup,
                        token_output, vector_packing, whitening)
from strata.llm.vectors import quantised


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spot_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text and with the next document."""
    return spotsigs.compare_with_edits(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the best window of each."""
    return decontaminate.find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of 1024 tokens, one row per piece."""
    pieces = vector_packing.pack_documents(_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def selected_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Documents that probably reach the best grade, with expected grade and that probability.

    Grades come from the labels: 0 for toxic texts, 1 for poor ones, 2 for good ones.
    """
    docs = _table(spark, root, "documents")
    grade = (1 - F.col("toxic")) * (1 + F.col("quality"))
    model = quality.learn_grades(docs, _table(spark, root, "labels"), grade)
    graded = quality.grade_documents(docs, model).withColumn("p_good", F.element_at("tails", -1))
    return graded.where("p_good >= 0.5").select("doc_id", "expected_grade", "p_good")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words per document, and what is left without repeated passages of 35 words or more."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_dedup.near_duplicate_classes(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    placed = language.identify_language(docs.select("doc_id", "text"), profiles)
    return placed.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without runs of lines that occurred before."""
    return line_dedup.remove_repeated_lines(_table(spark, root, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and secrets in every document."""
    found = pii.find_personal_data(_table(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "n_secret")


def token_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as binary matrices of token ids."""
    return token_output.token_matrices(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight main components, each with unit variance.

    Entries become integers, in steps of 1/1024, so that all statistics are exact.
    """
    return whitening.whiten(quantised(_table(spark, root, "embeddings"), "embedding", 1024, 100_000))


def earlier_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per document, and what is left without strings of 50 bytes from earlier documents."""
    kept = byte_dedup.remove_earlier_strings(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
