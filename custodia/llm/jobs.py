"""Each corpus operator as a job over a folder of tables: ``job(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from custodia.llm import (
    alignment,
    byte_bpe,
    lexical_search,
    mixing,
    near_dedup,
    passages,
    personal_data,
    quality,
    secret_scan,
    sentence_pieces,
    toxicity,
    warc,
)
from custodia.runtime import new_run_folder

CAPTURE_DATE = "2026-01-01T00:00:00Z"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
ENGLISH_RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table of the folder: documents, pages or labels."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate component, and whether it is the one to keep."""
    return near_dedup.near_duplicates(spark, read_corpus(spark, root, "documents"), min_percent=85)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that also stand in other documents."""
    return passages.repeated_passages(spark, read_corpus(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents replicated so that small sources weigh more, in shuffled order."""
    return mixing.mix_sources(read_corpus(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it reads back from a new WARC archive, looked up by URL."""
    pages, folder = read_corpus(spark, root, "pages"), new_run_folder(spark, "warc")
    warc.write_archive(pages, folder, CAPTURE_DATE)
    return warc.look_up(pages, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality.judge_quality(spark, read_corpus(spark, root, "documents"))


def default_ranks(folder: str | None = None) -> bytes:
    """The multilingual rank file in ``folder``, by default that of TOKENIZER_DIR."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def default_pieces(folder: str | None = None) -> bytes:
    """The sentencepiece model in ``folder``, by default that of TOKENIZER_DIR."""
    return sentence_pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_bpe.round_trip(read_corpus(spark, root, "documents"), default_ranks())


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The expected toxicity severity of every document, learned from the labels."""
    docs = read_corpus(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_on_labels(docs, read_corpus(spark, root, "labels")))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, found by rules and by a trained character network."""
    docs = read_corpus(spark, root, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.fit_on_findings(docs))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_corpus(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary align in every document."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], ENGLISH_RANK_FILE))
    return alignment.link_statistics(spark, read_corpus(spark, root, "documents"), ranks, default_pieces(),
                                     new_run_folder(spark, "alignment"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's sentencepiece ids and of the text they decode to."""
    return sentence_pieces.round_trip(read_corpus(spark, root, "documents"), default_pieces())


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(spark, read_corpus(spark, root, "documents"),
                                         read_corpus(spark, root, "benchmark"), new_run_folder(spark, "search"))
