"""Which documents each stage of the corpus pipeline drops, and what packing keeps of the rest."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from loglens.llm.common import BATCH_BYTES, BATCH_SETTING
from tests.llm.corpus import SCHEMA, frame, odd_rows
from tests.llm.test_native import folded, normal
from tests.llm.test_near import brute, variants


def test_each_stage_drops_what_it_should(spark, tmp_path):
    stages = dict(corpus_pipeline.STAGES)
    rows = odd_rows(4) + variants(n=30)
    text = {r[0]: r[1] for r in rows}
    folder = str(tmp_path)
    words = max((folded(t) for t in text.values()), key=lambda w: len(set(w)))
    spark.createDataFrame([("q1", " ".join(words[20:32])), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    def left(name: str) -> set:
        out = stages[name](spark, frame(spark, rows), folder)
        kept = {r["doc_id"]: r["text"] for r in out.collect()}
        assert out.columns == frame(spark, rows).columns and all(text[i] == t for i, t in kept.items())
        return set(kept)

    lettered = {i for i, t in text.items() if any(c.isalpha() for c in t or "")}
    assert left("language") <= lettered
    first = {}
    for i in sorted(text):
        first.setdefault(normal(text[i]), i)
    assert left("exact copies") == set(first.values())
    assert left("near copies") == {i for i, (_, _, kept) in brute(rows, corpus_pipeline.SIMILAR_PERCENT).items() if kept}
    windows = {tuple(words[20 + k : 30 + k]) for k in range(3)}
    holds = lambda w: any(tuple(w[k : k + 10]) in windows for k in range(len(w) - 9))
    clean = {i for i, t in text.items() if not holds(folded(t))}
    assert left("benchmark passages") == clean and len(clean) < len(text)


def test_packing_is_the_last_stage_and_keeps_every_document(spark, tmp_path):
    name, stage = corpus_pipeline.STAGES[-1]
    rows = odd_rows(4)
    packed = stage(spark, frame(spark, rows), str(tmp_path)).groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert name == "packing" and all(r[1] == r[2] for r in packed.collect()) and packed.count() == len(rows)
    assert stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0


def _largest_batch(spark) -> int:
    """Bytes of the largest batch that a Python task gets of 10 MB of long texts in one partition."""

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.nbytes])], names=["n"])

    texts = spark.range(0, 1000, 1, 1).selectExpr("repeat('long text ', 1000) as text")
    return max(r["n"] for r in texts.mapInArrow(sizes, "n long").collect())


@pytest.mark.parametrize("name", ["language", "near copies", "packing"])
def test_python_tasks_get_long_texts_in_small_batches(spark, tmp_path, name):
    spark.conf.unset(BATCH_SETTING)
    try:
        dict(corpus_pipeline.STAGES)[name](spark, frame(spark, odd_rows(2)), str(tmp_path))
        assert _largest_batch(spark) < 2 * BATCH_BYTES
        spark.conf.set(BATCH_SETTING, "100000")  # a limit of the session's own stays
        dict(corpus_pipeline.STAGES)["packing"](spark, frame(spark, odd_rows(2)), str(tmp_path))
        assert _largest_batch(spark) < 200_000
    finally:
        spark.conf.unset(BATCH_SETTING)
