"""The operators of this package as queries over the tables of a data folder.

Each takes ``(spark, data_dir)`` and reads whole tables: ``documents`` (doc_id,
text, ...), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``labels`` (doc_id, toxic, ...). Tokenizer files are read from the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sessionflow.llm import (
    decontamination, fingerprints, html_text, jaccard_join, licenses, near_dedup, secret_scan, sentencepieces, token_counts,
    toxicity,
)
from sessionflow.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_text(read_table(spark, data_dir, "pages"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprints.fingerprint_report(read_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return sentencepieces.encoded_documents(read_table(spark, data_dir, "documents"),
                                            tokenizer_file("piece_bpe_32k.model"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.license_report(read_table(spark, data_dir, "documents"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of similar documents it belongs to."""
    return jaccard_join.similar_texts(read_table(spark, data_dir, "documents"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones."""
    return toxicity.toxicity_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near duplicates, and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))
