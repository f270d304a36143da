"""From raw documents to token ids: the stages of the corpus pipeline.

Every stage takes ``(spark, docs, root)`` and works on all that the stage
before it kept.  All but the last return the columns of ``docs``.  ``run``
writes each stage's result as Parquet and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import byte_bpe, jobs, mixing, near_dedup, personal_data, quality
from custodia.runtime import materialize, new_run_folder


def _kept(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id a decision keeps."""
    keep = decisions.where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(keep, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _kept(docs, quality.judge_quality(spark, docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return _kept(docs, near_dedup.near_duplicates(spark, docs, min_percent=80))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced and the length brought up to date."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that the sources reach their target weights, in shuffled order."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    return byte_bpe.encode(docs, jobs.default_ranks())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = jobs.read_corpus(spark, root, "documents")
    folder = new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(spark, stage(spark, docs, root), os.path.join(folder, str(i)))
    return docs
