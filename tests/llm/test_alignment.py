"""Token alignment against whole-text tokenisation by the libraries themselves."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from loglens.llm import token_alignment as A
from loglens.llm.common import stored
from tests.llm.corpus import frame, odd_rows

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def texts() -> list[str | None]:
    """Made-up texts in which white space, marks and rare characters meet."""
    rng = random.Random(3)
    bits = [
        "a", "b", "the", " the", " ", "  ", "\n", "\n\n", "\t", " \n", "\r\n", "\x1c", "\x85", "\xa0", "　", " ", "é", "漢字",
        ".", ",", "'s", "'", "<|endoftext|>", "<s>", "12", "\x00", "▁", "😀",
    ]
    mixed = ["".join(rng.choice(bits) for _ in range(rng.randrange(1, 25))) for _ in range(1500)]
    long = ["a b\n" * 100_000, "y" * 20_000, "漢字" * 3000]
    return [r[1] for r in odd_rows()] + mixed + long


def expected(rows: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    letters = A._byte_of_letter()
    # The bytes of every letter are those that the tokenizer's own decoder gives.
    assert all(decoders.ByteLevel().decode([chr(c)]) == chr(b) for c, b in letters.items() if b < 128)
    size_a = {i: len(t) for t, i in first.get_vocab().items()}
    out, documents = [], Counter()
    for text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(bytes_b) != (" " + text).encode():
            out.append((0, 0, [], Counter()))
            continue
        groups, open_a, open_b, end_a, end_b, j = [], [], [], 0, 0, 0
        for x in a:
            open_a.append(x)
            end_a += size_a[x]
            while end_b < end_a:
                open_b.append(b[j])
                end_b += len(bytes_b[j])
                j += 1
            if end_a == end_b:
                groups.append((open_a, open_b))
                open_a, open_b = [], []
        links = Counter()
        for x, y in groups:
            for (i, n), (k, m) in ((p, q) for p in Counter(x).items() for q in Counter(y).items()):
                links[i, k] += n * m
        documents.update(links.keys())
        out.append((len(a), len(b), groups, links))
    most = defaultdict(int)
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    join = lambda ids: ",".join(map(str, ids))
    return [
        (
            n_a, n_b, len(groups), ";".join(f"{join(x)}|{join(y)}" for x, y in groups), links.total(),
            sum(n for p, n in links.items() if documents[p] == most[p[0]]), sum(n * documents[p] for p, n in links.items()),
        )
        for n_a, n_b, groups, links in out
    ]


@pytest.mark.parametrize("most", [1_000_000, 50])
def test_groups_links_and_counts(spark, most):
    rows = texts()
    docs = frame(spark, [(i, t, None, None, None, "clash") for i, t in enumerate(rows)], 4)
    got = A.score_links(stored(A.align_tokenizers(docs), "aligned"), most).orderBy("doc_id").collect()
    found = [(r["n_a"], r["n_b"], r["n_groups"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in got]
    assert found == expected(rows)


def test_repeated_ids_and_no_rows(spark):
    docs = frame(spark, [(1, "a b", None, None, None, ""), (1, "a b", None, None, None, ""), (None, "a b", None, None, None, "")])
    got = A.score_links(stored(A.align_tokenizers(docs), "aligned")).collect()
    assert [r["count_sum"] for r in got] == [6, 6, 6]
    assert A.score_links(stored(A.align_tokenizers(docs.limit(0)), "aligned")).count() == 0


def test_frequent_words_outlive_the_rest(monkeypatch):
    monkeypatch.setattr(A, "CACHED_STRETCHES", 3)
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as g:
        use = A.Aligner(f.read(), g.read())
    for k in range(20):
        once, again = use.lookup([b" the", f" word{k}".encode()]), use.lookup([b" the", f" word{k}".encode()])
        assert once == again and len(use.stretches) + len(use.earlier) < 10


def test_many_stretches_aligned_together_equal_each_alone():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as f, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as g:
        use = A.Aligner(f.read(), g.read())
    stretches = [b" the", b" unheard-of", "\u6f22\u5b57".encode() * 40, b"\nline", b" " + b"y" * 500, b" a", "\u00e9\U0001f600".encode() * 9]
    stretches = [x if x[:1] in b" \n" else b" " + x for x in stretches]
    pairs = use._ids(stretches)
    together = use.align(*pairs)
    assert together == [use.align([a], [b])[0] for a, b in zip(*pairs)]
    assert [x[:2] for x in together] == [(len(a), len(b)) for a, b in zip(*pairs)]
