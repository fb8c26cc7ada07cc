"""Cached encoding, packing and coded token files: equality, optimality and exact round trips."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loglens.llm import packing, token_files
from loglens.llm.tokens import Encoder, encoder
from tests.llm.corpus import SCHEMA, frame, odd_rows

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def rows():
    return odd_rows(9)


@pytest.fixture(scope="module")
def want(rows):
    plain = Tokenizer.from_file(PATH)
    return {r[0]: [*plain.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows}


def test_cached_encoding_equals_the_tokenizer():
    texts = [r[1] for r in odd_rows(3)] + [
        "it's. can't! A'S 'll. x.'s", "İstanbul. ÉCOLE, é. K̊", "<|STARTOFTEXT|> <|startoftext|>. a<|endoftext|>.",
        "a. b  c,", "1,234.5 a1. ²x.", "ſ. ß! ́. a̸. ≯", "foo...bar?! #$%",
    ]
    with open(PATH, encoding="utf-8") as f:
        use = encoder(f.read())
    plain = Tokenizer.from_file(PATH)
    ids, starts = use.encode(pa.array(texts), 1)
    for t, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == [*plain.encode(t or "", add_special_tokens=False).ids, 1], t


def test_cuts_cost_the_least():
    rng = random.Random(1)
    for _ in range(60):
        at = np.cumsum([rng.randint(1, 5) for _ in range(9)])
        cost = np.array([rng.choice([0, 1, 4]) for _ in at])
        size = 8

        def price(ends):
            total, p = 0, 0
            for e in ends:
                if at[e] - p > size:
                    return float("inf")
                total, p = total + size - (at[e] - p) + cost[e], at[e]
            return total

        ends = [int(np.searchsorted(at, x)) for x in packing.best_cuts(at, cost, size)]
        last = len(at) - 1
        best = min(price([*c, last]) for k in range(last + 1) for c in itertools.combinations(range(last), k))
        assert ends[-1] == last and price(ends) == best


@pytest.mark.parametrize("size,block", [(64, 500), (2048, 1 << 19)])
def test_packing_places_every_token_once(spark, rows, want, size, block, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", block)
    got = packing.pack_documents(frame(spark, rows), size).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0 and r["doc_tokens"] == len(want[r["doc_id"]])
        pieces[r["doc_id"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {k: list(itertools.chain(*(i for _, i in sorted(v)))) for k, v in pieces.items()} == want
    for k, v in pieces.items():
        starts = [s for s, _ in sorted(v)]
        assert starts == [0, *itertools.accumulate(len(i) for _, i in sorted(v))][:-1]
    padding = 0
    for v in sequences.values():
        offsets = sorted(v)
        assert [o for o, _ in offsets] == [0, *itertools.accumulate(n for _, n in offsets)][:-1]
        total = sum(n for _, n in v)
        assert total <= size
        padding += 0 if total & (total - 1) == 0 else size - total
    assert padding < 0.05 * sum(map(len, want.values()))


def test_code_lengths_are_optimal_and_limited():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 7, 200):
        counts = (rng.pareto(0.4, n) * 10).astype(np.int64) + 1
        lengths = token_files.code_lengths(counts, 9)
        assert lengths.max() <= 9 and (n == 1 or np.sum(0.5 ** lengths.astype(float)) == 1)
    fibonacci = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert sorted(token_files.code_lengths(fibonacci).tolist()) == [1, 2, 3, 4, 5, 6, 7, 7]
    assert token_files.code_lengths(fibonacci, 4).max() == 4


def test_files_give_back_every_id_in_order(spark, rows, want, tmp_path):
    path = str(tmp_path / "ids")
    tokens = token_files.tokenize(frame(spark, rows))
    tokens.write.parquet(f"{path}-tokens")
    token_files.write_ids(spark.read.parquet(f"{path}-tokens"), path)
    got = {r["doc_id"]: r for r in token_files.read_ids(spark, path).collect()}
    start = 0
    for k in sorted(want):
        assert (got[k]["start"], got[k]["n_tokens"]) == (start, len(want[k]))
        assert np.frombuffer(got[k]["ids"], "<u4").tolist() == want[k]
        start += len(want[k])
    assert len(got) == len(rows)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(none).count() == 0
    token_files.write_ids(token_files.tokenize(none), str(tmp_path / "none"))
    assert token_files.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_a_word_is_kept_once_whatever_its_case_and_marks():
    with open(PATH, encoding="utf-8") as f:
        use = Encoder(f.read())
    texts = ["zebra Zebra ZEBRA, zebra. (zebra! Élan élan;", "\u212aelvin kelvin İx ix H\u0331 h\u0331"]
    ids, starts = use.encode(pa.array(texts))
    plain = Tokenizer.from_file(PATH)
    for t, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == plain.encode(t, add_special_tokens=False).ids
    assert sorted(x for x in use.known if "zebra" in x.lower()) == ["(zebra", "(zebra!", "zebra"]
