"""From raw documents to a tokenised training mix.

``STAGES`` names the steps in order. Each takes (spark, docs, sf_dir) and returns a DataFrame; its
result is written and read again as the next one's ``docs``. All but the last keep the columns of the
documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.bpe import bpe_round_trip
from streamlens.llm.exact_dedup import drop_exact_duplicates
from streamlens.llm.language_id import keep_languages
from streamlens.llm.mixing import mix_documents
from streamlens.llm.near_dedup import drop_near_duplicates
from streamlens.llm.storing import stored
from streamlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that read like none of the languages."""
    return keep_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact copies."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents until each source has its share, some of them twice."""
    return mix_documents(docs)


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents; the ids are what training reads."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe_round_trip(docs, vocabulary, with_ids=True)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
