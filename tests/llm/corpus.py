"""Small made-up corpora for the operator tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def prose(rng: random.Random, n: int, words: int = 60) -> str:
    """Made-up text of ``n`` words with sentences and lines."""
    out = []
    for i in range(n):
        w = f"w{rng.randrange(words)}"
        out.append(w.capitalize() if i % 7 == 0 else w + ("." if i % 7 == 6 else ""))
    return "".join(w + ("\n" if i % 14 == 13 else " ") for i, w in enumerate(out))


def odd_rows(seed: int = 5) -> list[tuple]:
    """Copies, near copies, shared passages and odd texts, in mixed order; made up for the tests."""
    rng = random.Random(seed)
    base = [prose(rng, rng.choice([5, 30, 90, 200]), 5000) for _ in range(25)]
    shared = prose(rng, 40, 5000)
    texts = [
        None, None, "", "", " \t\n ", "a", "A", "ä", "Ä é x", "MIT license", "the MIT License; apache license",
        "gnu General\nPublic  license mit license mit license", "x " * 400, "x " * 401, "y" * 3000,
        "Released under the MIT License", "😀 emoji words 😀 and more", "\x00null\x00 char", "one\n\none\n\none\n\none\n",
        "<|endoftext|> It's 3.14 don't, I'LL İ ﬁ Å é Σ",
        *base, *base[:6], *(b + " tail" for b in base[:8]), *(b.replace(" ", "  ") for b in base[:3]),
        *(b[:60] + shared + b[60:] for b in base[5:15]), shared, shared + "\n",
    ]
    ids = list(range(0, 7 * len(texts), 7))
    rng.shuffle(ids)
    langs = ["en", None, "de", "fr"]
    return [(i, t, langs[i % 4], "s", None if t is None else len(t), "clash") for i, t in zip(ids, texts)]


def frame(spark, rows: list[tuple], parts: int = 3):
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)
