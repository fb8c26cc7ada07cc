"""Which tokens of one tokenizer stand for which tokens of another.

Both token sequences of a text cover the same bytes.  Every byte at which tokens of
both end closes a group; tokens that share a group are linked.

Neither kind of tokenizer joins a letter or mark to a space behind it, so the text is
cut into stretches between such places.  Words repeat: a stretch is tokenised and
aligned once and kept.  New stretches are aligned many at a time.
"""

from __future__ import annotations

import json
import os
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain, compress, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import BROADCAST_ROWS, id_and_text, kept, stored
from loglens.llm.hashing import buffers, slices

CACHED_STRETCHES = 100_000
LONGEST_CACHED = 200  # bytes
SLICE_BYTES = 4 << 20
# How a byte-level vocabulary of this kind splits text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE, _LINE = 32, 10
# No cut before a space if white space follows: it may belong to the same token.
_WHITE = np.zeros(256, bool)
_WHITE[[*range(9, 14), *range(28, 33)]] = True
_NO_CUT = _WHITE.copy()
_NO_CUT[[0xC2, 0xE1, 0xE2, 0xE3]] = True
NOTHING = (0, 0, 0, b"", b"")


def _byte_of_letter() -> dict[int, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 letters stand for themselves, the rest for the other bytes in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: b for b in plain} | {256 + i: b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class Aligner:
    """Tokenises with both tokenizers and aligns; keeps what repeats."""

    def __init__(self, definition_a: str, model_b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        letter = _byte_of_letter()
        made = json.loads(definition_a)
        special = {x["id"] for x in made["added_tokens"]}  # their strings in a text are plain text
        self.bytes_a = {i: bytes(letter[ord(c)] for c in t) for t, i in made["model"]["vocab"].items() if i not in special}
        self.a = Encoding("a", pat_str=SPLIT, mergeable_ranks={t: i for i, t in self.bytes_a.items()}, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model_b)
        pieces = (self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.space = self.b.piece_to_id("▁")
        self.size_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.size_a[list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        self.size_b = np.array(list(map(len, self.bytes_b)))
        # Each id as text, with each of the three marks that may stand behind it.
        self.names = [b"%d%c" % (i, m) for i in range(max(len(self.size_a), len(self.size_b))) for m in b",|;"]
        self.name_sizes = np.array(list(map(len, self.names)))
        self.stretches: dict[bytes, tuple | None] = {}
        self.earlier: dict[bytes, tuple | None] = {}

    def _ids(self, texts: list[bytes]) -> tuple[list[list[int]], list[list[int]]]:
        """Both token sequences of each stretch of text."""
        plain = [x.decode() for x in texts]
        # The second tokenizer puts a space in front by itself; no piece joins it to a line break.
        of_b = self.b.encode([x.removeprefix(" ") for x in plain], num_threads=1)
        of_b = [(b or [self.space]) if x[0] == _SPACE else b[1:] for x, b in zip(texts, of_b)]
        return list(map(self.a.encode_ordinary, plain)), of_b

    def _learn(self, texts: list[bytes]) -> list[tuple | None]:
        """The alignment of each stretch of text, or None if a tokenizer does not give its bytes back."""
        of_a, of_b = self._ids(texts)
        back = lambda ids, of: b"".join([of[x] for x in ids])
        fits = [back(a, self.bytes_a) == x == back(b, self.bytes_b) for x, a, b in zip(texts, of_a, of_b)]
        if all(fits):
            return self.align(of_a, of_b)
        found = iter(self.align(list(compress(of_a, fits)), list(compress(of_b, fits))))
        return [next(found) if x else None for x in fits]

    def align(self, of_a: list[list[int]], of_b: list[list[int]]) -> list[tuple[int, int, int, bytes, bytes]]:
        """Alignment of pairs of token sequences, each pair over the same bytes.

        For each pair: tokens of each kind, groups, the groups as text, and links
        as (id, id, times) in a row.
        """
        if not of_a:
            return []
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (of_a, of_b))
        a, b = (np.fromiter(chain.from_iterable(x), np.int32, n.sum()) for x, n in ((of_a, n_a), (of_b, n_b)))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.zeros((2, end_a[-1] + 1), bool)
        ends[0, end_a] = ends[1, end_b] = True
        last_a, last_b = ends[1, end_a], ends[0, end_b]  # tokens that close a group
        to_a, to_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        size_a, size_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        from_a, from_b = to_a - size_a, to_b - size_b
        until = np.searchsorted(to_a, np.cumsum(n_a)) + 1  # groups up to the end of each pair

        # A group's tokens of the first kind, then those of the second, each with the mark behind it.
        names = np.empty(len(a) + len(b), np.int64)
        names[np.arange(len(a)) + np.repeat(from_b, size_a)] = 3 * a + last_a
        names[np.arange(len(b)) + np.repeat(to_a, size_b)] = 3 * b + 2 * last_b
        text = b"".join([self.names[x] for x in names.tolist()])
        text_ends = np.cumsum(self.name_sizes[names])[np.cumsum(n_a + n_b) - 1].tolist()

        times = size_a * size_b
        large = np.flatnonzero(times >= 64)  # there, repeats are multiplied instead of listed
        times[large] = 0
        upto = np.cumsum(times)
        group = np.repeat(np.arange(len(times)), times)
        one, two = np.divmod(np.arange(upto[-1]) - (upto - times)[group], size_b[group])
        links = np.ones((len(group), 3), np.int32)
        links[:, 0], links[:, 1] = a[from_a[group] + one], b[from_b[group] + two]
        links, link_ends = links.tobytes(), (12 * upto[until - 1]).tolist()
        more: dict[int, bytes] = {}
        for g in large.tolist():
            parts = (Counter(x[i:j].tolist()).items() for x, i, j in ((a, from_a[g], to_a[g]), (b, from_b[g], to_b[g])))
            counted = array("i", [v for (y, n), (z, o) in product(*parts) for v in (y, z, n * o)])
            k = int(np.searchsorted(until, g, "right"))
            more[k] = more.get(k, b"") + counted.tobytes()

        found = zip(
            n_a.tolist(),
            n_b.tolist(),
            np.diff(until, prepend=0).tolist(),
            [text[i : j - 1] for i, j in zip([0, *text_ends], text_ends)],
            [links[i:j] for i, j in zip([0, *link_ends], link_ends)],
        )
        return [(*x, y + more[k]) if k in more else (*x, y) for k, (*x, y) in enumerate(found)] if more else list(found)

    def lookup(self, stretches: list[bytes]) -> list[tuple | None]:
        """The alignment of each distinct stretch; those not seen for long are forgotten."""
        recent, earlier = self.stretches, self.earlier
        found = [recent.get(x, NOTHING) for x in stretches]
        places = [k for k, y in enumerate(found) if y is NOTHING]
        new = []
        for k in places:
            found[k] = earlier.get(stretches[k], NOTHING)
            if found[k] is NOTHING:
                new.append(k)
        for i in range(0, len(new), 4096):
            part = new[i : i + 4096]
            for k, y in zip(part, self._learn([stretches[k] for k in part])):
                found[k] = y
        recent.update((stretches[k], found[k]) for k in places if len(stretches[k]) <= LONGEST_CACHED)
        if len(recent) > CACHED_STRETCHES:
            self.earlier, self.stretches = recent, {}
        return found


def _stretches(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The texts, each with a space in front, cut before spaces behind other characters; first cut of each text."""
    large = pa.large_string()
    spaced = pc.binary_join_element_wise(pa.scalar(" ", large), texts.cast(large), pa.scalar("", large))
    data, starts = buffers(spaced)
    cut = np.zeros(len(data) + 1, bool)
    before, here, behind = data[:-2], data[1:-1], data[2:]
    cut[1:-2] = (here == _SPACE) & (before != _SPACE) & ~_NO_CUT[behind] | (here == _LINE) & ~_WHITE[before] & (before < 128)
    cut[starts] = True
    at = np.flatnonzero(cut)
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)])
    return parts.dictionary_encode(), np.searchsorted(at, starts)


def _links(of: list[tuple], codes: np.ndarray, doc: np.ndarray, n: int) -> pa.Array:
    """Each document's linked id pairs, each pair once with how often it is linked."""
    flat = np.frombuffer(b"".join([x[4] for x in of]), np.int32).reshape(-1, 3)
    sizes = np.fromiter((len(x[4]) // 12 for x in of), np.int64, len(of))
    begins = np.cumsum(sizes) - sizes
    size = sizes[codes]
    ends = np.cumsum(size)
    rows = flat[np.repeat(begins[codes] - ends + size, size) + np.arange(size.sum())]
    owner = np.repeat(doc, size)
    pair = rows[:, 0].astype(np.int64) << 32 | rows[:, 1]
    order = np.lexsort((pair, owner))
    pair, owner = pair[order], owner[order]
    first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    times = np.add.reduceat(rows[order, 2].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    pair = pair[first]
    links = pa.StructArray.from_arrays(
        [pa.array((pair >> 32).astype(np.int32)), pa.array(pair.astype(np.int32)), pa.array(times)], names=["a", "b", "times"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(owner[first], np.arange(n + 1)).astype(np.int32), links)


def align_tokenizers(docs: DataFrame, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """Token groups and links of every document under two tokenizers.

    Columns: row (a number of its own for each row), doc_id, n_a, n_b, n_groups,
    ``groups`` (``a1,a2|b1;a3|b2,b3``) and ``links`` (pairs of ids that share a group,
    with how often).  A text that is null or empty, or that either tokenizer does not
    give back byte for byte, has no tokens.
    """
    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(path_a or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    with open(path_b or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast((definition, f.read()))  # a few MB
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = kept(("aligner", key), lambda: Aligner(*shared.value))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, texts in slices(batch.column("text"), SLICE_BYTES):
                n = len(texts)
                parts, firsts = _stretches(texts)
                of = use.lookup(parts.dictionary.to_pylist())
                codes = parts.indices.to_numpy()
                doc = np.repeat(np.arange(n), np.diff(firsts))
                fits = np.fromiter((x is not None for x in of), bool, len(of))[codes]
                whole = (np.bincount(doc, ~fits, n) == 0) & (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)
                codes, doc = codes[whole[doc]], doc[whole[doc]]
                of = [x or NOTHING for x in of]
                sums = [np.bincount(doc, np.fromiter((x[k] for x in of), float, len(of))[codes], n).astype(int) for k in range(3)]
                bounds, names = np.searchsorted(doc, np.arange(n + 1)).tolist(), codes.tolist()
                groups = [b";".join([of[c][3] for c in names[i:j]]) for i, j in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(row, row + n)),
                        batch.column("doc_id").slice(start, n),
                        *map(pa.array, sums),
                        pa.array(groups, pa.binary()).cast(pa.string()),
                        _links(of, codes, doc, n),
                    ],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups", "links"],
                )
                row += n

    links = "links array<struct<a: int, b: int, times: long>>"
    return docs.mapInArrow(run, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, groups string, {links}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether no other partner of ``a`` has more."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_docs"))
    partners = Window.partitionBy("a")  # at most as many rows as the other vocabulary has entries
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(partners))


def score_links(aligned: DataFrame, most_broadcast: int = BROADCAST_ROWS) -> DataFrame:
    """Per row of a stored alignment: n_links, n_best and count_sum, with its columns but ``links``.

    n_best counts the links to the partner that most documents give an ``a`` id,
    count_sum adds up the documents of every link's pair.  The most frequent pairs,
    nearly all links, are broadcast, at most ``most_broadcast``; rarer ones are joined
    by a shuffle, which then has no frequent keys.
    """
    counts = stored(pair_counts(aligned), "pair-counts")
    power = F.floor(F.log2("n_docs")).cast("int")
    sizes = sorted(((r[0], r[1]) for r in counts.groupBy(power).count().collect()), reverse=True)  # at most 64 rows
    totals = list(accumulate(n for _, n in sizes))
    low = min((p for (p, _), total in zip(sizes, totals) if total <= most_broadcast), default=64)
    frequent = F.broadcast(counts.filter(power >= low))
    one = aligned.select(*(c for c in aligned.columns if c != "links"), F.expr("inline_outer(links)"))
    found = one.join(frequent, ["a", "b"], "left")
    if totals and totals[-1] > most_broadcast:
        rare = one.join(frequent, ["a", "b"], "left_anti").join(counts.filter(power < low), ["a", "b"])
        found = found.filter("n_docs is not null or a is null").unionByName(rare)
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    return found.groupBy([c for c in aligned.columns if c != "links"]).agg(
        total(F.col("times")).alias("n_links"),
        total(F.when(F.col("best"), F.col("times"))).alias("n_best"),
        total(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
