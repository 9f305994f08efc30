"""Small document tables built for the tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, Shard int, row_key string"


def document(doc_id, text, lang="en"):
    return doc_id, text, lang, "made up", len(text or ""), "x", 1, None


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in every column, empty and very long texts, repeated rows and ids, clashing column names."""
    rng = random.Random(3)
    words = ["tree", "house", "été", "日本", "Blue,", "run.", "to", "the", "a"]
    texts = [" ".join(rng.choices(words, k=n)) for n in (1, 3, 60, 90, 400, 30_000)]
    rows = [document(k, t) for k, t in enumerate(texts)]
    rows += [document(10, None), document(11, ""), document(12, " \n\t "), document(13, "a" * 5000),
             document(14, texts[3]), document(14, texts[3]), document(15, texts[3] + " end"), document(0, "other text"),
             document(None, texts[2]), document(None, None, None), (None,) * 8]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    rows = [(k, k % 2, int(k == 3)) for k in range(12)] + [(1, None, None)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def items(spark):
    rows = [(1, "what grows in the deep forest", "moss and fern and one tall pine"), (2, None, None), (None, "", "yes")]
    return spark.createDataFrame(rows, "item_id long, question string, answer string")
