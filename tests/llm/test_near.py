"""Near-duplicate groups against all pairs of full sets."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loglens.llm import near_dedup
from loglens.llm.components import components
from tests.llm.corpus import SCHEMA, frame, odd_rows, prose


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else ({tuple(w)} if w else set())


def brute(rows, percent=85):
    sets = {i: shingles(t) for i, t, *_ in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                p, q = root(a), root(b)
                label[max(p, q)] = min(p, q)
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def variants(seed=2, n=90):
    """Copies of one made-up text with a growing number of changed words."""
    rng = random.Random(seed)
    base = prose(rng, 150, 5000).split(" ")
    rows = []
    for k in range(n):
        w = list(base)
        for at in rng.sample(range(len(w)), k % 9):
            w[at] = f"new{rng.randrange(10**6)}"
        rows.append((1000 + k, " ".join(w), None, None, None, None))
    return rows


@pytest.mark.parametrize("chunk", [4096, 12])
def test_groups(spark, chunk):
    rows = odd_rows(11) + variants()
    want = brute(rows)
    got = near_dedup.near_duplicates(frame(spark, rows), chunk_docs=chunk).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(rows)
    groups = [v[1] for v in want.values()]
    assert len(set(groups)) < len(groups) - 30


def test_tasks_stay_small_where_similar_texts_are_not_linked(spark, monkeypatch):
    """120 made-up pages of one template, 60 percent alike, and copies of two of them with one word changed."""
    head = [f"t{k}" for k in range(225)]
    pages = [[*head, *(f"p{i}x{k}" for k in range(75))] for i in range(120)]
    pages += [[*pages[3][:-1], "end"], [*pages[70][:-1], "end"]]
    rows = [(i, " ".join(w), None, None, None, None) for i, w in enumerate(pages)]
    largest, link = [], near_dedup._link_chunks

    def watched(docs, *args, **more):
        sizes = docs.select("unit", F.explode("chunks").alias("chunk")).groupBy("unit", "chunk").count()
        largest.append(sizes.agg(F.max("count")).first()[0])
        return link(docs, *args, **more)

    monkeypatch.setattr(near_dedup, "_link_chunks", watched)
    got = near_dedup.near_duplicates(frame(spark, rows), chunk_docs=12).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == brute(rows)
    assert len(largest) == 2 and all((n or 0) <= 60 for n in largest)


def test_bands_follow_the_threshold():
    assert near_dedup.banding(85) == (24, 6)
    for percent in (30, 50, 70, 80, 85, 95):
        bands, width = near_dedup.banding(percent)
        assert (1 - (percent / 100) ** width) ** bands <= 1.2e-5 and bands * width <= 150


def test_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark):
    words = [f"w{k}" for k in range(104)]
    texts = [" ".join(words), " ".join([*words[:93], *(f"x{k}" for k in range(11))])]
    one, two = map(shingles, texts)
    assert 0.80 <= len(one & two) / len(one | two) < 0.85
    rows = [(k, t, None, None, None, None) for k, t in enumerate(texts)]
    left = corpus_pipeline.keep_one_of_similar(spark, frame(spark, rows), "")
    assert [r["doc_id"] for r in left.collect()] == [0]


def test_registers_follow_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    a, b = np.sort(pool[:2000]), np.sort(pool[1000:])
    ra, rb, both = near_dedup.registers([a, b, np.union1d(a, b)])
    assert abs((ra == rb).mean() - 1 / 3) < 0.13
    assert (np.maximum(ra, rb) == both).all()


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 40)] + [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    label = {x: x for p in links for x in p}
    for _ in range(200):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    want = {k: v for k, v in label.items() if any(k in p and p[0] != p[1] for p in links)}
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r[0]: r[1] for r in got} == want and len(got) == len(want)


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketching_takes_little_memory_whatever_the_batch():
    class Frame:
        def mapInArrow(self, run, schema):
            return run

    rng = random.Random(8)
    texts = [prose(rng, 5000, 50_000) for _ in range(130)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    run = near_dedup.sketch_documents(Frame())
    assert batch.nbytes > 4 << 20
    tracemalloc.start()
    try:
        rows = sum(out.num_rows for out in run(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts) and peak < 100 << 20
