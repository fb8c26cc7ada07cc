"""Token ids of whole texts, with repeated words encoded once per worker.

No token of the word-level vocabularies used here crosses white space, so a
text's ids are those of its white-space-separated chunks in a row.  Most chunks
have been seen before; their ids come from a bounded per-process cache.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from loglens.llm.common import kept

CACHED_CHUNKS = 300_000
BATCH_CHUNKS = 4096
# Closing marks that are a token run of their own behind a letter.
_MARKS = ".,;:!?*&%$#"
_ACCENTED = "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
_WORD = rf"^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[{_MARKS}]*)$"


class Encoder:
    """Encodes Arrow string arrays with a tokenizer given as its JSON text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        # The model reads each byte of a letter as one printable character.
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(c): as_bytes(c)[0][0] for c in _ACCENTED}

    def _words(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words, which are neither normalised nor split."""
        known, model, letters = self.known, self.tokenizer.model, self.letters
        for w in words:
            if w not in known:
                found = model.tokenize(w if w.isascii() else w.translate(letters))
                known[w] = array("I", [x.id for x in found]).tobytes()
        return [known[w] for w in words]

    def _others(self, chunks: list[str]) -> list[bytes]:
        """Ids of any chunks; marks behind an ASCII letter are looked up apart."""
        known, parts = self.known, {}
        for c in chunks:
            if c not in known:
                core = c.rstrip(_MARKS)
                if not (core and core[-1].isascii() and core[-1].isalpha()):
                    core = c
                parts[c] = core, c[len(core) :]
        new = [x for x in {y for p in parts.values() for y in p} if x not in known]
        for i in range(0, len(new), BATCH_CHUNKS):  # an encoding is far larger than its ids
            batch = new[i : i + BATCH_CHUNKS]
            for t, e in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                known[t] = array("I", e.ids).tobytes()
        for c, (core, tail) in parts.items():
            known[c] = known[core] + known[tail]
        return [known[c] for c in chunks]

    def _chunks(self, chunks: pa.Array) -> list[bytes]:
        """Ids of each distinct chunk; most are a word in any case with marks behind it."""
        if len(self.known) > CACHED_CHUNKS:
            self.known = {"": b""}
        parts = pc.extract_regex(chunks, _WORD)
        words = pc.utf8_lower(pc.struct_field(parts, "word")).dictionary_encode()
        marks = pc.struct_field(parts, "marks").dictionary_encode()
        # Place -1 is for chunks of another form.
        of_word = [*self._words(words.dictionary.to_pylist()), b""]
        of_marks = [*self._others(marks.dictionary.to_pylist()), b""]
        places = (x.indices.fill_null(-1).to_numpy().tolist() for x in (words, marks))
        found = [of_word[i] + of_marks[j] for i, j in zip(*places)]
        other = parts.is_null()
        for k, ids in zip(np.flatnonzero(other).tolist(), self._others(chunks.filter(other).to_pylist())):
            found[k] = ids
        return found

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one entry more)."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        firsts = split.offsets.to_numpy()
        firsts = firsts - firsts[0]
        chunks = split.flatten().dictionary_encode()
        codes = chunks.indices.to_numpy()
        of_chunk = self._chunks(chunks.dictionary)
        if end_id is not None:  # one more chunk behind each text
            codes = np.insert(codes, firsts[1:], len(of_chunk))
            of_chunk.append(array("I", [end_id]).tobytes())
            firsts = firsts + np.arange(len(firsts))
        flat = np.frombuffer(b"".join(of_chunk), "<u4")
        sizes = np.fromiter(map(len, of_chunk), np.int64, len(of_chunk)) // 4
        begins = np.cumsum(sizes) - sizes
        n = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(n)])
        kind = np.int32 if max(ends[-1], len(flat)) < 1 << 31 else np.int64
        places = np.repeat((begins[codes] - ends[:-1]).astype(kind), n)
        places += np.arange(ends[-1], dtype=kind)
        return flat[places], ends[firsts]


def encoder(definition: str) -> Encoder:
    """One encoder, with its cache, per definition and worker process."""
    return kept(("tokens", definition), lambda: Encoder(definition))


def read_definition(spark: SparkSession, path: str | None = None):
    """Broadcast a tokenizer file, a few MB whatever the corpus, to all workers."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
