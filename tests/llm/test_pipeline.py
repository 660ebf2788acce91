"""The whole way from raw documents to tokens, on documents whose fate is known."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int) -> list[str]:
    made = random.Random(seed)
    return ["".join(made.choices("abcdefghij", k=made.randint(2, 8))) for _ in range(n)]


# Made up: 30 different texts, then what each stage is to drop.
TEXTS = {k: prose(k, 80 + k) for k in range(30)}
DIFFERENT = [(k, " ".join(words), "en", "web") for k, words in TEXTS.items()]
NO_LANGUAGE = [
    (100, None, None, "web"),
    (101, "", "en", "web"),
    (102, "12 $$ 34 \n 56", None, "web"),
    (103, "".join(chr(random.Random(k).randint(0x4E00, 0x9FFF)) for k in range(300)), None, "web"),
]
COPIES = [(200 + k, " ".join(TEXTS[k]), "en", "web") for k in range(5)]
NEAR_COPIES = [(300 + k, " ".join([*TEXTS[k], "more"]), "en", "web") for k in range(10, 15)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = DIFFERENT + NO_LANGUAGE + COPIES + NEAR_COPIES
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(path, "documents.parquet"))
    return path


def test_each_stage_drops_only_its_own(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    left = {r[0]: r for r in DIFFERENT + COPIES + NEAR_COPIES}
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:3], ([], COPIES, NEAR_COPIES), strict=True):
        docs = stage(spark, docs, folder)
        left = {k: r for k, r in left.items() if r not in gone}
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        assert sorted(map(tuple, docs.collect())) == sorted(left.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_mix_of_what_is_kept_is_tokenised(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    times = Counter(r["doc_id"] for r in found)
    assert set(times) == set(TEXTS) and set(times.values()) == {1, 2}
    # One source has to give one and a half times its words; only its last document may exceed that.
    words = sum(map(len, TEXTS.values()))
    extra = sum(n * len(TEXTS[k]) for k, n in times.items()) - 1.5 * words
    assert 0 <= extra < max(map(len, TEXTS.values()))
    assert all(len(r["ids"]) == 4 * r["n_tokens"] > 0 for r in found)
