"""Prepare a text corpus for training: each stage reads what the one before it kept.

``run`` applies the stages to the ``documents`` table of a folder. Every stage is written
as Parquet and read again, so a lost executor never repeats an earlier stage; what a stage
has read is deleted once its own result is written. A run that fails starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, language, line_dedup, near_dedup, vector_packing
from strata.operators.staging import Staging

#: Texts whose n-grams are less in place than this are no running text of a known language.
LEAST_LANGUAGE_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts of no known language; ``lang`` becomes the identified language."""
    placed = language.identify_language(docs, language.learn_profiles(docs))
    known = placed.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop runs of lines that occurred before, and texts of which nothing is left."""
    kept = line_dedup.remove_repeated_lines(docs).where("n_lines > n_removed")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, documents without id last."""
    return near_dedup.keep_one_per_class(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, one row per piece with its token ids."""
    return vector_packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` of ``sf_dir``; returns the packed pieces."""
    staging = Staging(spark)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        kept = staging.keep(stage(spark, docs, sf_dir))
        if number:
            staging.drop(docs)
        docs = kept
    return docs
