"""The piece models: the forward sum by enumeration, and accuracy on held-out texts."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from loglens.llm import languages
from loglens.llm.common import stored
from loglens.llm.jobs import identify_languages
from tests.conftest import tables_dir
from tests.llm.corpus import SCHEMA, frame, odd_rows


def test_all_cuts_are_summed():
    pieces = ["a", "ab", "b", "ba", "▁", "▁a", "▁ab"]
    rng = np.random.default_rng(1)
    model = languages.PieceModel(pieces, ["x", "y"], rng.random((len(pieces) + 1, 2)) / 9)

    def total(text, k):
        if not text:
            return 1.0
        one = [] if text[0] in pieces else [model.chances[-1, k] * total(text[1:], k)]
        return sum(one + [model.chances[i, k] * total(text[len(p) :], k) for i, p in enumerate(pieces) if text.startswith(p)])

    words = ["a", "abab", "baz", "é", "aabba"]
    want = [[math.log(total("▁" + w, k)) for k in range(2)] for w in words]
    assert np.allclose(model.log_likelihood(words), want)


def test_learning_raises_the_likelihood():
    words, counts = ["abab", "ab", "ba", "baba"], np.array([[5, 0], [9, 1], [1, 8], [0, 6.0]])
    model = languages.PieceModel(["▁", "a", "b", "ab", "ba", "▁ab", "▁ba"], ["x", "y"])
    scores = []
    for _ in range(4):
        scores.append((model.log_likelihood(words) * counts).sum())
        model.learn(words, counts, 1)
    assert scores == sorted(scores)


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet")).select("doc_id", "lang")
    found = identify_languages(spark, tables_dir("sf0.01")).filter("held_out").join(docs, "doc_id").collect()
    right = sum(r["lang_pred"] == r["lang"] for r in found) / len(found)
    assert len(found) > 200 and right > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_odd_texts_and_empty_tables(spark):
    rows = frame(spark, odd_rows())
    model = languages.fit(rows)
    got = {r["doc_id"]: r for r in languages.identify(rows, model).collect()}
    for i, text, *_ in odd_rows():
        letters = any(c.isalpha() for c in text or "")
        assert (got[i]["lang_pred"] != "und") == letters and got[i]["kept"] == "clash"
        assert letters or got[i]["score"] == 0
    none = spark.createDataFrame([], SCHEMA)
    assert languages.identify(none, languages.fit(none)).count() == 0
    assert {r["lang_pred"] for r in languages.identify(rows, languages.fit(none)).collect()} == {"und"}


@pytest.mark.parametrize("rows", [odd_rows(), []])
def test_pipeline_stages(spark, tmp_path, rows):
    import corpus_pipeline

    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    passage = " ".join(str(max(rows, key=lambda r: len(r[1] or ""))[1]).split()[:5]) if rows else "a b"
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    bench.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    before = {r[0] for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        left = {r[0] for r in out.select("doc_id").collect()}
        assert left <= before
        before, docs = left, stored(out, "stage")
    assert corpus_pipeline.run(spark, str(tmp_path)).columns[0] == "doc_id"
