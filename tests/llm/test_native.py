"""Block naming, licenses, line runs, sharding and benchmark windows against brute force."""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.llm import decontamination, exact_dedup, licenses, line_dedup, sharding
from tests.llm.corpus import SCHEMA, frame, odd_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.fixture(scope="module")
def rows():
    return odd_rows()


@pytest.mark.parametrize("block", [7, 16_384])
def test_exact_duplicates(spark, rows, block, monkeypatch):
    monkeypatch.setattr(exact_dedup.name_documents, "__defaults__", (block,))
    groups = defaultdict(list)
    for r in rows:
        groups[normal(r[1])].append(r[0])
    want = {r[0]: (min(g := groups[normal(r[1])]), len(g), min(g) == r[0], sha(normal(r[1]))) for r in rows}
    got = exact_dedup.exact_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows) and {r[0]: tuple(r[1:]) for r in got} == want


def test_exact_duplicates_of_rows_without_or_with_equal_ids(spark):
    same = [(1, "a b", None, None, None, None), (1, "a  b", None, None, None, None), (None, "c", None, None, None, None)]
    got = exact_dedup.exact_duplicates(frame(spark, same)).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 2, True), (1, 1, 2, True), (None, None, 1, True)]


def test_license_scan(spark, rows):
    got = {r["doc_id"]: r for r in licenses.license_scan(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        w = folded(text)
        at = {n: [k for k in range(len(w)) if tuple(w[k : k + len(p)]) == p] for p, n in licenses.PHRASES.items()}
        all_at = sorted(k for v in at.values() for k in v)
        r = got[i]
        assert (r["n_words"], r["n_base"]) == (len(w), len(all_at))
        assert (r["first_word"], r["last_word"]) == ((all_at[0], all_at[-1]) if all_at else (None, None))
        assert r["base_labels"] == ",".join(sorted(n for n, v in at.items() if v))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_short_notices_need_their_distinguishing_words(spark):
    texts = {
        "Licensed under CC BY 4.0": "",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "Released under the BSD License": "",
        "Released under the\nMIT License": "mit,mit-notice",
        "Licensed under the Mozilla Public License, Version 2.0": "",
        "Licensed under the Apache License, Version 2.0; talks at mit were released": "apache,apache-2.0",
        licenses.TEMPLATES["bsd"].replace("Redistribution", "Copying"): "bsd",
    }
    rows = [(k, t, None, None, None, None) for k, t in enumerate(texts)]
    got = {r["doc_id"]: r["labels"] for r in licenses.license_scan(frame(spark, rows)).collect()}
    assert got == dict(enumerate(texts.values()))


def test_every_template_above_the_threshold_is_named(spark):
    texts = {
        "Licensed under CC BY 4.0": "cc-by-nc-4.0",  # 6 of 7 words
        "Released under the BSD License": "mit-notice",  # 4 of 5 words
        "Released under a license": "",
        licenses.TEMPLATES["bsd"].replace("Redistribution", "Copying"): "bsd",
        "": "",
    }
    rows = [(k, t, None, None, None, None) for k, t in enumerate(texts)]
    got = {r["doc_id"]: r["similar"] for r in licenses.license_scan(frame(spark, rows)).collect()}
    assert got == dict(enumerate(texts.values()))


def test_a_hyphenated_notice_lies_whole_in_a_block(spark):
    notice = " ".join(f"a{k}-b{k}-c{k}" for k in range(8))
    rows = [(k, "x " * k + notice + " x" * 40, None, None, None, None) for k in range(24)]
    got = licenses.license_scan(frame(spark, rows), {"made-up": notice}, 1.0).collect()
    assert len(got) == 24 and {r["labels"] for r in got} == {"made-up"}


def test_template_join_finds_every_block(spark, rows):
    from loglens.llm.common import id_and_text

    templates = {"t1": "w1 w2 w3 w4 w5", "t2": "apache license w7 w8", "t3": "w1 w9 x"}
    extra = [(10_000 + k, f"w1 w2 q{k} w4 w5 x w9 " * (k + 1), None, None, None, None) for k in range(6)]
    data = frame(spark, rows + extra)
    want = set()
    size = 2 * 5
    for i, text, *_ in rows + extra:
        w = folded(text)
        for b, s in enumerate(range(0, max(1, len(w)), size // 2)):
            have = set(w[s : s + size])
            for label, ws in licenses.template_words(templates).items():
                if len(have & set(ws)) >= math.ceil(0.6 * len(ws) - 1e-9):
                    want.add((i, b, label))
    got = licenses.template_matches(id_and_text(data), templates, 0.6).collect()
    assert {(r["doc_id"], r["block"], r["label"]) for r in got} == want and len(want) > 5


def test_line_runs(spark, rows):
    seen, want, run = set(), {}, 3
    for i, text, *_ in sorted(rows):
        lines = [x.rstrip(" ") for x in (text or "").split("\n")]
        gone = set()
        for k in range(1, run + 1):
            for s in range(len(lines) - k + 1):
                key = tuple(lines[s : s + k])
                n = len(re.findall(r"[^\x20\x09-\x0D]+", "\n".join(key)))
                if k == run or n >= 50 or (n and k == len(lines)):
                    if key in seen:
                        gone |= set(range(s, s + k))
                    seen.add(key)
        kept = "\n".join(x for k, x in enumerate((text or "").split("\n")) if k not in gone)
        want[i] = (len(lines), len(gone), kept)
    got = line_dedup.drop_repeated_lines(frame(spark, rows)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and sum(v[1] for v in want.values()) > 20


def test_long_lines_and_short_documents_are_removed(spark):
    long, half = " ".join(f"w{k}" for k in range(60)), " ".join(f"v{k}" for k in range(30))
    texts = [f"one\n{long}\ntwo", long, f"three\n{half}\n{half}x\nfour", f"{half}\n{half}x", "few words", "few words", "two"]
    rows = [(k, t, None, None, None, None) for k, t in enumerate(texts)]
    got = line_dedup.drop_repeated_lines(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {0: 0, 1: 1, 2: 0, 3: 2, 4: 0, 5: 1, 6: 0}


def test_shards_fit_and_follow_the_directory(spark, rows):
    limit = 4000
    got = sharding.assign_shards(frame(spark, rows), limit).collect()
    assert len(got) == len(rows)
    sums = defaultdict(list)
    for r in got:
        sums[r["shard"]].append(r["bytes"])
    assert all(sum(v) <= limit or len(v) == 1 for v in sums.values())
    assert all(r["shard_bytes"] == sum(sums[r["shard"]]) and r["shard_rows"] == len(sums[r["shard"]]) for r in got)
    names = sorted(sums)
    assert len(names) > 3 and not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_one_id_with_most_rows_is_split(spark):
    hot = [(1, f"text {k} " * 20, None, None, None, None) for k in range(200)]
    got = sharding.assign_shards(frame(spark, hot), 4000).select("shard", "shard_bytes").distinct().collect()
    assert len(got) > 5 and all(r["shard_bytes"] <= 4000 for r in got)


def brute_shards(rows: list[tuple], limit: int) -> dict[str, list[tuple]]:
    """Split the fullest bucket bit by bit until every one fits or holds one (id, text) only."""
    depth = 0
    total = sum(size for *_, size in rows)
    while total > limit * 2**depth:
        depth += 1
    open_, done = defaultdict(list), {}
    for row in rows:
        open_[row[0][:depth]].append(row)
    while open_:
        prefix, held = open_.popitem()
        if sum(size for *_, size in held) <= limit or len({bits for bits, *_ in held}) == 1:
            done[prefix] = held
        else:
            for row in held:
                open_[row[0][: len(prefix) + 1]].append(row)
    return done


def test_written_shards_match_brute_force(spark, rows, tmp_path):
    """Made-up rows, some without an id and some that repeat one."""
    odd = rows + rows[:5] + [(None, f"no id {k} " * 30, None, None, None, "x") for k in range(4)] + [(7, "other text", None, None, None, None)]
    docs, path = frame(spark, odd), str(tmp_path / "shards")
    sharding.write_shards(docs, path, 4000)
    hashed = docs.select(sharding._bits("doc_id", F.coalesce("text", F.lit(""))), "doc_id", F.octet_length(F.coalesce("text", F.lit("")))).collect()
    want = brute_shards([tuple(r) for r in hashed], 4000)
    got = defaultdict(list)
    for r in sharding.read_shards(spark, path).collect():
        got[r["shard"]].append(r)
    sizes = {name: sorted(((r["doc_id"] or -1), r["bytes"]) for r in held) for name, held in got.items()}
    # Where only one half of a split has rows, its name may be longer than that of brute force, never its content other.
    assert sorted(sizes.values()) == sorted(sorted((i or -1, n) for _, i, n in held) for held in want.values())
    assert all(r["shard_bytes"] == sum(x["bytes"] for x in held) and r["shard_rows"] == len(held) for held in got.values() for r in held)
    back = spark.read.parquet(path).drop("shard")
    assert sorted(map(repr, back.select(docs.columns).collect())) == sorted(map(repr, docs.collect()))


def test_contamination(spark, rows):
    long = [r for r in rows if r[1] and len(folded(r[1])) > 60]
    items = [(k, " ".join(folded(r[1])[5 : 5 + n])) for k, (r, n) in enumerate(zip(long, [3, 10, 12, 30, 9, 25]))]
    items += [(90, "mit license"), (91, ""), (92, None), (93, "MIT License!"), (None, "emoji words"), (90, "mit license")]
    want = {}
    for i, text, *_ in rows:
        w, hit, who = folded(text), set(), set()
        for item, t in items:
            g = folded(t)
            n = min(10, len(g))
            grams = {tuple(g[k : k + n]) for k in range(len(g) - n + 1)} if n else set()
            for k in range(len(w) - n + 1) if n else ():
                if tuple(w[k : k + n]) in grams:
                    hit |= set(range(k, k + n))
                    who.add(item)
        who = sorted(str(x) for x in who if x is not None)
        want[i] = (len(w), len(hit), len(who), sha(",".join(who)), bool(hit))
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(frame(spark, rows), bench).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(rows)
    assert sum(v[4] for v in want.values()) > 10


def test_an_empty_table_has_no_shards(spark, tmp_path):
    sharding.write_shards(spark.createDataFrame([], SCHEMA), str(tmp_path / "shards"))
    assert sharding.read_shards(spark, str(tmp_path / "shards")).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert licenses.license_scan(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert decontamination.contamination(none, bench).count() == 0
    full = frame(spark, odd_rows()[:5])
    assert [r[0] for r in decontamination.contamination(full, bench).select("contaminated").distinct().collect()] == [False]
