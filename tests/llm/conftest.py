"""Corpus tests run on small rows that each test builds."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture
def frame(spark):
    """Documents from texts, numbered from 1, with columns whose names a job might use itself."""

    def make(texts, **extra):
        schema = "doc_id long, text string, score string, found int, words string, votes int"
        return spark.createDataFrame([(k, text, "x", 7, None, 1) for k, text in enumerate(texts, 1)], schema)

    return make
