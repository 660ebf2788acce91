"""The operators of this package applied to whole tables.

Each job reads ``<data_dir>/<table>.parquet``. Vocabulary files come from the folder in the
environment variable ``TOKENIZER_DIR`` unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streamlens.llm.bpe import bpe_round_trip
from streamlens.llm.exact_dedup import exact_duplicates
from streamlens.llm.language_id import identify_languages
from streamlens.llm.licenses import license_scan
from streamlens.llm.line_dedup import repeated_lines
from streamlens.llm.mixing import source_mix
from streamlens.llm.near_dedup import near_duplicates
from streamlens.llm.quality import quality_rules
from streamlens.llm.secrets import secret_scan
from streamlens.llm.source_divergence import source_divergence
from streamlens.llm.token_alignment import align_tokens
from streamlens.llm.token_counts import piece_counts
from streamlens.sources.tables import read_table


def _vocabulary(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return license_scan(read_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact copies of each document, and which one stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's tokens and the text they decode to, as digests."""
    return bpe_round_trip(read_table(spark, data_dir, "documents"), _vocabulary(tokenizers, "word_bpe_49k.json"))


def document_piece_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How many greedy word pieces each document has."""
    return piece_counts(read_table(spark, data_dir, "documents"), _vocabulary(tokenizers, "byte_bpe_50k.tiktoken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources."""
    return source_mix(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return identify_languages(read_table(spark, data_dir, "documents"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near copies of each document, and which one stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each line of the documents occurs first, typing errors aside."""
    return repeated_lines(read_table(spark, data_dir, "documents"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the vocabulary of each source differs from the others of its language."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents hold passwords, keys and tokens."""
    return secret_scan(read_table(spark, data_dir, "documents"))


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Which tokens of two vocabularies cover the same text of each document."""
    files = (_vocabulary(tokenizers, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, data_dir, "documents"), *files)
