"""Stages of the corpus pipeline on null and repeated document ids.

All texts here are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


def _text(name):
    return " ".join(f"{name}{k}" for k in range(30))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "c"), (1, "c"), (2, "d"), (2, "e"), (3, "a")]
    return spark.createDataFrame([(i, _text(t), "en", "s", len(_text(t))) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_one_row_stays_of_each_group(spark, docs):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == [_text(t) for t in "abcde"]
    assert {r["doc_id"] for r in kept if r["text"] == _text("b")} == {None}


def test_mix_takes_each_row_once_from_a_single_source(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in mixed) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
