"""Removing word passages that already stand in an earlier document.

A passage counts as repeated from ``window`` words on.  Documents first hash
short word runs only where the position modulo 7 lies in the difference cover
{0, 1, 3}: for any two positions there is a shift below 7 that brings both into
the cover, so two documents that share a window also share such an anchor.  Only
around anchors found in two documents are full windows hashed and compared, which
extends each match to its true ends.

Hashes travel in packed arrays, one row per task slice and target bucket.  A slice
settles what it can by itself and asks once per distinct hash, so a passage that
stands in very many documents puts few rows into one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import id_and_text
from loglens.llm.hashing import U, buffers, slices, window_hashes, word_hashes, word_spans

WINDOW_WORDS = 13
PERIOD, COVER = 7, (0, 1, 3)
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20  # text whose hashes are compared at a time, about as many bytes
_DEALT = "bucket int, keys binary, owners binary, counts binary, settled boolean"


def _packed(keys: np.ndarray, owners: np.ndarray, buckets: int, width: int, settled: bool) -> Iterator[pa.RecordBatch]:
    """Rows of (key, owner) pairs by the bucket of the key; keys cut to ``width`` low bytes."""
    if not len(keys):
        return
    bucket = ((keys >> U(40)) % U(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    keys, owners, bucket = keys[order], owners[order], bucket[order]
    low = np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
    run = np.flatnonzero((np.diff(owners, prepend=owners[0] - 1) != 0) | (np.diff(bucket, prepend=-1) != 0))
    counts = np.diff(np.append(run, len(keys))).astype("<u4")
    begin = np.flatnonzero(np.diff(bucket, prepend=-1))
    ends = [*begin[1:].tolist(), len(keys)]
    runs = [*np.searchsorted(run, begin).tolist(), len(run)]
    names, sizes = owners[run].astype("<i8").tobytes(), counts.tobytes()
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[begin]),
            pa.array([low[width * a : width * b] for a, b in zip(begin.tolist(), ends)], pa.binary()),
            pa.array([names[8 * a : 8 * b] for a, b in zip(runs, runs[1:])], pa.binary()),
            pa.array([sizes[4 * a : 4 * b] for a, b in zip(runs, runs[1:])], pa.binary()),
            pa.array([settled] * len(begin)),
        ],
        names=["bucket", "keys", "owners", "counts", "settled"],
    )


def _firsts(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, owner) pairs sorted so, each key's first, and its number of owners, per pair."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new_key = np.ones(len(keys), bool)
    new_key[1:] = keys[1:] != keys[:-1]
    fresh = new_key.copy()
    fresh[1:] |= owners[1:] != owners[:-1]
    keys, owners, new_key = keys[fresh], owners[fresh], new_key[fresh]
    begin = np.flatnonzero(new_key)
    n = np.diff(np.append(begin, len(keys)))
    return keys, owners, new_key, np.repeat(n, n)


def repeated_keys(
    rows: DataFrame, hash_rows: Callable, width: int, first_too: bool, text_bytes: int
) -> DataFrame:
    """Which hashes of each document also occur in another: one row (doc_id, keys).

    ``hash_rows(batch)`` yields (keys, owners) arrays.  With ``first_too`` every
    document of a shared hash gets it, else only those behind the smallest id.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, text_bytes // BUCKET_BYTES + 1)
    mask = U((1 << 8 * width) - 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, owners in hash_rows(batch):
                keys, owners, first, n = _firsts(keys, owners)
                known = (n > 1) & (first_too | ~first)
                for settled, these in ((True, known), (False, first)):
                    # Back in document order, so that one owner's keys lie together.
                    k, o = keys[these], owners[these]
                    order = np.argsort(o, kind="stable")
                    yield from _packed(k[order], o[order], buckets, width, settled)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asked = None, []

        def shared() -> Iterator[pa.RecordBatch]:
            if asked:
                keys, owners, first, n = _firsts(*(np.concatenate(x) for x in zip(*asked)))
                these = (n > 1) & (first_too | ~first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners[these]), pa.array(keys[these].view(np.int64))], names=["doc_id", "key"]
                )

        for batch in batches:
            for bucket, keys, owners, counts, settled in zip(*(batch.column(c).to_pylist() for c in range(5))):
                low = np.zeros((len(keys) // width, 8), np.uint8)
                low[:, :width] = np.frombuffer(keys, np.uint8).reshape(-1, width)
                keys = low.reshape(-1).view("<u8")
                owners = np.repeat(np.frombuffer(owners, "<i8"), np.frombuffer(counts, "<u4"))
                if settled:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(owners), pa.array(keys.view(np.int64))], names=["doc_id", "key"]
                    )
                    continue
                if bucket != current:
                    yield from shared()
                    current, asked = bucket, []
                asked.append((keys & mask, owners))
        yield from shared()

    return (
        rows.mapInArrow(ask, _DEALT)
        .repartition(partitions, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(answer, "doc_id long, key long")
        .groupBy("doc_id")
        .agg(F.collect_list("key").alias("keys"))
    )


def _hashed(texts: pa.Array) -> tuple:
    """Bytes, word begins and ends, first word of each text, and the word hashes."""
    data, starts = buffers(texts)
    begin, end, firsts = word_spans(data, starts)
    return data, starts, begin, end, firsts, word_hashes(data, begin, end)


def _windows(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number and first word of each run of ``size`` words inside one text."""
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero(text[: max(0, len(text) - size + 1)] == text[size - 1 :]) if len(text) >= size else np.zeros(0, int)
    return window_hashes(words, size)[at], text[at], at


def _anchors(words: np.ndarray, firsts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, text, at = _windows(words, firsts, window - PERIOD + 1)
    use = np.isin((at - firsts[text]) % PERIOD, COVER)
    return keys[use], text[use], at[use]


def _marked(lists: pa.Array, keys: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Whether each text's own list (null: none) holds the key."""
    low = keys & U((1 << 8 * width) - 1)
    found = np.zeros(len(keys), bool)
    bounds = np.searchsorted(text, np.arange(len(lists) + 1))
    for i in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
        a, b = bounds[i], bounds[i + 1]
        found[a:b] = np.isin(low[a:b], lists[i].values.to_numpy().view(U))
    return found


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the words left, joined by one space.

    Words are runs of bytes other than ASCII white space.  A word goes if it lies
    in a window of ``window`` words (at least 7) that also starts in a document
    with a smaller id.  Null and empty texts have no words; rows without an id are
    left out; rows that repeat an id count as one document and are all returned.
    """
    texts = id_and_text(docs).filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    def anchors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        owners = batch.column("doc_id").to_numpy()
        for at, part in slices(batch.column("text"), SLICE_BYTES):
            *_, firsts, words = _hashed(part)
            keys, text, _ = _anchors(words, firsts, window)
            yield keys, owners[at + text]

    def candidates(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        owners = batch.column("doc_id").to_numpy()
        for at, part in slices(batch.column("text"), SLICE_BYTES):
            *_, firsts, words = _hashed(part)
            keys, text, where = _anchors(words, firsts, window)
            shared = where[_marked(batch.column("keys").slice(at, len(part)), keys, text, 5)]
            near = np.zeros(len(words) + 1, np.int32)  # +1 where windows over an anchor begin, -1 behind
            np.add.at(near, np.maximum(shared - PERIOD + 1, 0), 1)
            np.add.at(near, shared + 1, -1)
            keys, text, where = _windows(words, firsts, window)
            use = np.cumsum(near)[where] > 0
            yield keys[use], owners[at + text[use]]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text"), SLICE_BYTES):
                data, starts, begin, end, firsts, words = _hashed(part)
                keys, text, where = _windows(words, firsts, window)
                hit = where[_marked(batch.column("keys").slice(at, len(part)), keys, text, 8)]
                depth = np.zeros(len(words) + 1, np.int32)
                np.add.at(depth, hit, 1)
                np.add.at(depth, hit + window, -1)
                kept = np.cumsum(depth)[:-1] == 0
                # Bytes of kept words, each with one space behind it.
                edges = np.zeros(len(data) + 2, np.int8)
                edges[begin[kept]] += 1
                edges[end[kept]] -= 1
                inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
                gap = np.zeros(len(data) + 1, bool)
                gap[end[kept]] = True
                use = (inside | gap)[:-1]
                left = np.where(inside[:-1], data, np.uint8(32))[use].tobytes()
                at_left = np.concatenate([[0], np.cumsum(use)])[starts].tolist()
                out = [left[a:b].strip(b" ") for a, b in zip(at_left, at_left[1:])]
                n, total = np.diff(firsts), np.concatenate([[0], np.cumsum(kept)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(part)),
                        pa.array(n),
                        pa.array(n - np.diff(total[firsts])),
                        pa.array(out, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = repeated_keys(texts, anchors, 5, True, text_bytes)
    later = repeated_keys(texts.join(shared, "doc_id"), candidates, 8, False, text_bytes)
    return texts.join(later, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string"
    )
