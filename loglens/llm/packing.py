"""Packing documents into training sequences of bounded length.

Each task packs the documents of its input split in their order.  Dynamic
programming over the possible cuts (ends of documents and sentences, and points
inside very long sentences) minimises padding plus a penalty for each cut inside
a document; a monotone queue keeps the best earlier cut of the sliding window,
so the work is linear in the number of cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loglens.llm.common import id_and_text
from loglens.llm.hashing import slices
from loglens.llm.tokens import encoder, read_definition

SEQUENCE_TOKENS = 2048
END_ID = 1
SENTENCE_PENALTY, INNER_PENALTY = 1, 4  # in tokens of padding
BLOCK_TOKENS = 1 << 19


def possible_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, inner: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut positions in ascending order and the penalty of each.

    Where two ends are far apart, points every ``inner`` tokens are added between them.
    """
    ends = np.union1d(doc_ends, sentence_ends)
    before = np.concatenate([[0], ends[:-1]])
    extra = (ends - before - 1) // inner
    extra[ends - before < 8 * inner] = 0
    number = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    at = np.union1d(ends, np.repeat(before, extra) + inner * number)
    cost = np.full(len(at), INNER_PENALTY)
    cost[np.searchsorted(at, sentence_ends)] = SENTENCE_PENALTY
    cost[np.searchsorted(at, doc_ends)] = 0
    return at, cost


def best_cuts(at: np.ndarray, cost: np.ndarray, size: int) -> list[int]:
    """Ends of the sequences that cover 0..at[-1] at the least total cost.

    A sequence from cut i to cut j costs ``size - (at[j] - at[i]) + cost[j]``.
    """
    places, total, back = [0, *at.tolist()], [0.0], [0]
    queue = deque([(0.0, 0)])  # (cost so far + position, cut), ascending
    for j, c in enumerate(cost.tolist(), 1):
        p = places[j]
        while places[queue[0][1]] < p - size:
            queue.popleft()
        key, i = queue[0]
        total.append(key + size - p + c)
        back.append(i)
        key = total[j] + p
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    ends, j = [], len(places) - 1
    while j:
        ends.append(places[j])
        j = back[j]
    return ends[::-1]


def _tail(n: int) -> list[int]:
    """Lengths of full powers of two for the last tokens, which then need no padding."""
    return [1 << k for k in range(n.bit_length() - 1, -1, -1) if n >> k & 1]


def pack_documents(
    docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, tokenizer_path: str | None = None
) -> DataFrame:
    """Pieces of documents placed in sequences of at most ``size`` tokens.

    Columns: doc_id, start (the document's tokens before the piece), length,
    ids (little-endian 32-bit), doc_tokens, sequence_id, offset.  Every document,
    also a null or empty one, ends with ``end_id`` and appears whole.  The last
    sequences of an input split are cut to powers of two.
    """
    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    definition = read_definition(docs.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = encoder(definition.value)
        vocabulary = use.tokenizer.get_vocab(with_added_tokens=True)
        stops = np.zeros(max(vocabulary.values()) + 1, bool)
        stops[[i for t, i in vocabulary.items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        sequence = TaskContext.get().partitionId() << 33
        # Not yet packed: ids, and per document its id, tokens already packed and tokens left.
        ids, names, begun, left = np.zeros(0, "<u4"), [], np.zeros(0, np.int64), np.zeros(0, np.int64)

        def place(last: bool) -> pa.RecordBatch:
            nonlocal sequence, ids, names, begun, left
            doc_ends = np.cumsum(left)
            ends = best_cuts(*possible_cuts(doc_ends, np.flatnonzero(stops[ids]) + 1, max(1, size // 64)), size)
            if last:
                from_end = ends[-2] if len(ends) > 1 else 0
                ends = ends[:-1] + (from_end + np.cumsum(_tail(ends[-1] - from_end))).tolist()
            else:
                ends = ends[:-1]  # the open last sequence goes on with the next documents
            ends = np.array(ends, np.int64)
            bounds = np.union1d(ends, doc_ends[doc_ends <= ends[-1]])
            begins = np.concatenate([[0], bounds[:-1]])
            doc = np.searchsorted(doc_ends, begins, "right")
            seq = np.searchsorted(ends, begins, "right")
            starts = np.concatenate([[0], ends])
            start = begins - (doc_ends - left)[doc] + begun[doc]
            data = ids.tobytes()
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([names[d] for d in doc.tolist()], names_type),
                    pa.array(start),
                    pa.array(bounds - begins),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(begins.tolist(), bounds.tolist())], pa.binary()),
                    pa.array((begun + left)[doc]),
                    pa.array(sequence + seq),
                    pa.array(begins - starts[seq]),
                ],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += len(ends)
            rest = int(np.searchsorted(doc_ends, ends[-1], "right"))
            ids, names = ids[ends[-1] :], names[rest:]
            begun, left = begun[rest:].copy(), left[rest:].copy()
            if len(left):
                cut = len(ids) - left.sum()  # negative: of the first document, so many are packed
                begun[0] -= cut
                left[0] += cut
            return out

        names_type = None
        for batch in batches:
            names_type = batch.schema.field("doc_id").type
            for at, texts in slices(batch.column("text")):
                new, starts = use.encode(texts, end_id)
                ids = np.concatenate([ids, new])
                names += batch.column("doc_id").slice(at, len(texts)).to_pylist()
                begun = np.concatenate([begun, np.zeros(len(texts), np.int64)])
                left = np.concatenate([left, np.diff(starts)])
                if len(ids) >= BLOCK_TOKENS:
                    yield place(last=False)
        if len(ids):
            yield place(last=True)

    columns = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.mapInArrow(pack, columns)
