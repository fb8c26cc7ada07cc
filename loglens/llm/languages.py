"""Language identification by segmentation-marginalised piece models.

Every language has its own probabilities over one fixed public vocabulary of word
pieces.  A word's probability is the sum over all ways to cut it into pieces,
computed by a forward pass; the probabilities are learned by expectation
maximisation over the same cuts.  A text gets the language under which its words
are most probable.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.common import kept
from loglens.llm.hashing import slices

UNKNOWN = "und"
MOST_LETTERS = 24  # longer letter runs are scored in parts
LONGEST_PIECE = 8
SEED = 1e-7  # probability of a letter that is no piece
CACHED_CHUNKS = 500_000
CACHED_BYTES = 64 << 20  # of scores, one for each chunk and language
_LETTERS = regex.compile(r"\p{L}+")


def public_pieces(path: str | None = None) -> list[str]:
    """Lower-case letter pieces of a sentencepiece vocabulary; word starts carry a mark."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    plain = {p for p in pieces if (x := p.removeprefix("▁")) and x.isalpha() and x == x.lower()}
    return sorted(p for p in plain if len(p) <= LONGEST_PIECE)


class PieceModel:
    """Piece probabilities of all languages, one column each; the last row is for unknown letters."""

    def __init__(self, pieces: list[str], languages: list[str], chances: np.ndarray | None = None):
        self.languages = languages
        self.pieces = pieces
        self.number = {p: i for i, p in enumerate(pieces)}
        n = len(pieces)
        self.chances = np.full((n + 1, len(languages)), 1 / max(n, 1)) if chances is None else chances
        self.chances[n] = SEED

    def cuts(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Every piece at every place: word, begin, end and piece, by end and word."""
        get, unknown = self.number.get, len(self.pieces)
        word, begin, end, piece = [], [], [], []
        for k, w in enumerate(words):
            w = "▁" + w
            for i in range(len(w)):
                for j in range(i + 1, min(len(w), i + LONGEST_PIECE) + 1):
                    p = get(w[i:j], unknown)
                    if p != unknown or j == i + 1:
                        word.append(k)
                        begin.append(i)
                        end.append(j)
                        piece.append(p)
        found = tuple(np.array(x, np.int32) for x in (word, begin, end, piece))
        order = np.lexsort((found[0], found[2]))
        return tuple(x[order] for x in found)

    def _pass(self, n: int, word: np.ndarray, begin: np.ndarray, end: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Probability of each word up to each place, over all cuts."""
        reached = np.zeros((n, int(end.max(initial=0)) + 1, len(self.languages)))
        reached[:, 0] = 1
        steps = np.searchsorted(end, np.arange(reached.shape[1] + 1))
        for j in range(1, reached.shape[1]):
            s = slice(steps[j], steps[j + 1])
            w = word[s]
            if len(w):
                first = np.flatnonzero(np.diff(w, prepend=-1))
                reached[w[first], j] = np.add.reduceat(reached[w, begin[s]] * self.chances[piece[s]], first)
        return reached

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """One row per word (at most MOST_LETTERS letters), one column per language."""
        if not words:
            return np.zeros((0, len(self.languages)))
        reached = self._pass(len(words), *self.cuts(words))
        return np.log(reached[np.arange(len(words)), [len(w) + 1 for w in words]])

    def learn(self, words: list[str], counts: np.ndarray, rounds: int = 5) -> None:
        """Expectation maximisation from each language's word counts (one column each)."""
        word, begin, end, piece = self.cuts(words)
        lengths = np.array([len(w) + 1 for w in words])
        # The same pass from the other side gives the probability of what follows.
        back = (lengths[word] - end, lengths[word] - begin)
        order = np.lexsort((word, back[1]))
        for _ in range(rounds):
            forward = self._pass(len(words), word, begin, end, piece)
            behind = self._pass(len(words), word[order], back[0][order], back[1][order], piece[order])
            total = forward[np.arange(len(words)), lengths]
            share = forward[word, begin] * self.chances[piece] * behind[word, back[0]] / total[word] * counts[word]
            for k in range(len(self.languages)):
                seen = np.bincount(piece, share[:, k], len(self.pieces) + 1)[:-1] + 0.01
                self.chances[:-1, k] = seen / seen.sum()


def fit(
    labelled: DataFrame,
    vocabulary_path: str | None = None,
    docs_per_language: int = 2000,
    words_per_language: int = 8000,
    most_languages: int = 1000,
) -> PieceModel:
    """Learn from a bounded sample of rows with ``lang`` and ``text``.

    About ``docs_per_language`` documents of each of the ``most_languages`` most
    frequent labels are read, and their most frequent words collected.  Each language
    is learned from its own words alone, so memory does not grow with their number.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    counted = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    languages = sorted(r["lang"] for r in counted)
    pieces = public_pieces(vocabulary_path)
    if not languages:
        return PieceModel(pieces, [])
    share = {r["lang"]: min(1.0, docs_per_language / r["count"]) for r in counted}
    shares = F.create_map(*(F.lit(x) for k in languages for x in (k, share[k])))
    sample = labelled.filter(F.col("lang").isin(languages)).filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(shares, F.col("lang")) * (1 << 20)
    )
    parts = rf"\p{{L}}{{1,{MOST_LETTERS}}}"  # longer runs in parts, as they are scored
    ranked = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(parts), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= words_per_language)
        .collect()
    )
    own: dict[str, list] = {k: [] for k in languages}
    for r in words:
        own[r["lang"]].append((r["word"], r["count"]))
    model = PieceModel(pieces, languages)
    for k, language in enumerate(languages):
        if own[language]:
            names, counts = zip(*sorted(own[language]))
            one = PieceModel(pieces, [language])
            one.learn(list(names), np.array(counts, float)[:, None])
            model.chances[:, k] = one.chances[:, 0]
    return model


class Scorer:
    """Sums word scores per text; distinct chunks are scored once and kept."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self.row: dict[str, int] = {}
        self.table = np.zeros((1 << 14, len(self.model.languages) + 1))  # grows by doubling

    def _rows(self, chunks: list[str]) -> np.ndarray:
        if len(self.row) > CACHED_CHUNKS or self.table.nbytes > CACHED_BYTES:
            self._clear()
        if new := [c for c in chunks if c not in self.row]:
            runs = [[x[i : i + MOST_LETTERS] for x in _LETTERS.findall(c.lower()) for i in range(0, len(x), MOST_LETTERS)] for c in new]
            distinct = {r: i for i, r in enumerate(dict.fromkeys(r for rs in runs for r in rs))}
            names = list(distinct)
            scores = [self.model.log_likelihood(names[i : i + 5000]) for i in range(0, len(names), 5000)]
            scores = np.concatenate([np.zeros((0, len(self.model.languages))), *scores])
            of = np.repeat(np.arange(len(new)), list(map(len, runs)))
            which = np.array([distinct[r] for rs in runs for r in rs], int)
            added = np.zeros((len(new), self.table.shape[1]))
            for k in range(len(self.model.languages)):
                added[:, k] = np.bincount(of, scores[which, k], len(new))
            added[:, -1] = np.bincount(of, minlength=len(new))
            first, end = len(self.row), len(self.row) + len(new)
            while end > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[first:end] = added
            self.row.update(zip(new, range(first, end)))
        return np.array([self.row[c] for c in chunks], int)

    def score(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The most probable language of each text and its share of the probability."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        chunks = split.flatten().dictionary_encode()
        rows = self._rows(chunks.dictionary.to_pylist())
        codes = rows[chunks.indices.to_numpy()]
        text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        sums = np.stack([np.bincount(text, c[codes], len(texts)) for c in self.table.T], axis=1)
        likely, letters = sums[:, :-1], sums[:, -1] > 0
        if not likely.shape[1]:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        share = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
        best = likely.argmax(axis=1)
        return [self.model.languages[b] if x else UNKNOWN for b, x in zip(best, letters)], np.where(letters, share, 0.0)


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """The rows of ``docs`` with lang_pred and score (0 to 1), judged from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0.  Columns that
    already have these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast((model.pieces, model.languages, model.chances))
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = kept(("languages", key), lambda: Scorer(PieceModel(*shared.value)))
        for batch in batches:
            for at, part in slices(batch.column("text")):
                best, score = scorer.score(part)
                rows = batch.slice(at, len(part))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(best, pa.string()), pa.array(score)],
                    names=[*batch.schema.names, "lang_pred", "score"],
                )

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of all documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
