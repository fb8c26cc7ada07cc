"""Compact files of token ids: canonical, length-limited Huffman coding.

Code lengths come from the counts of all ids in the corpus.  Documents lie in
ascending order of their ids, in blocks that are decoded on their own: a table
look-up gives each symbol, and the bit offsets of checkpoints inside a block let
many positions be decoded side by side.

A folder holds two Parquet tables: ``codes`` (id, length) and ``blocks`` (part,
ids before the block in it, coded ids, checkpoints, and the id and length of each document).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import id_and_text
from loglens.llm.hashing import slices
from loglens.llm.tokens import encoder, read_definition

BLOCK_TOKENS = 1 << 17
STEP = 128  # ids between two checkpoints
MOST_BITS = 16


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``most_bits`` for the ids with a count, else 0.

    The package-merge method; the limit is raised if there are too many ids.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    most_bits = max(most_bits, int(len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    level, levels = leaves, []
    for _ in range(most_bits):
        order = np.argsort(level, kind="stable")
        levels.append(order < len(leaves))  # leaves come before packages
        level = level[order]
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        level = np.concatenate([leaves, packages])
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, id), from the lengths alone."""
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    codes = np.zeros(len(lengths), np.uint64)
    if len(used):
        most = int(lengths.max())
        spans = np.uint64(1) << (most - lengths[used].astype(np.int64)).astype(np.uint64)
        codes[used] = (np.cumsum(spans, dtype=np.uint64) - spans) >> (most - lengths[used].astype(np.int64)).astype(np.uint64)
    return codes


def encode_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits, and the bit offset of every ``STEP``-th id."""
    n = lengths[ids].astype(np.int64)
    ends = np.cumsum(n)
    at = ends - n
    word = at >> 5
    # Codes that begin in the same 32-bit word fill separate bits of it and the next.
    shifted = codes[ids] << (64 - (at & 31) - n).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    sums = np.add.reduceat(shifted, first)
    out = np.zeros(int(ends[-1] >> 5) + 2, np.uint32)
    out[word[first]] |= (sums >> np.uint64(32)).astype(np.uint32)
    out[word[first] + 1] |= (sums & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return out.astype(">u4").tobytes(), at[::STEP]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every value of the next ``most`` bits: the id and its code length."""
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    most = int(lengths.max()) if len(used) else 1
    spans = 1 << (most - lengths[used].astype(np.int64))
    table = np.zeros(1 << most, np.uint32)
    filled = np.repeat(used, spans)
    table[: len(filled)] = filled
    return table, lengths[table].astype(np.int64), most


def decode_ids(data: bytes, checkpoints: np.ndarray, n: int, table: np.ndarray, bits: np.ndarray, most: int) -> np.ndarray:
    """Decode ``n`` ids, all stretches between checkpoints side by side."""
    words = np.frombuffer(data, ">u4").astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    at = checkpoints.astype(np.int64).copy()
    out = np.zeros((STEP, len(at)), np.uint32)
    last = (n - 1) % STEP + 1
    for k in range(STEP):
        if k == last:  # the last stretch is shorter
            at = at[:-1]
        look = (pairs[at >> 5] >> (64 - most - (at & 31)).astype(np.uint64)) & np.uint64((1 << most) - 1)
        out[k, : len(at)] = table[look]
        at += bits[look]
    return out.T.reshape(-1)[:n]


def tokenize(docs: DataFrame, end_id: int = 1, tokenizer_path: str | None = None) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian, 16 bits each if they fit, else 32)."""
    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    definition = read_definition(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = encoder(definition.value)
        width = id_bytes(use.tokenizer.get_vocab_size(with_added_tokens=True))
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                ids, starts = use.encode(texts, end_id)
                data, starts = ids.astype(f"<u{width}").tobytes(), starts.tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)),
                        pa.array(np.diff(starts)),
                        pa.array([data[width * a : width * b] for a, b in zip(starts, starts[1:])], pa.binary()),
                    ],
                    names=["doc_id", "n_tokens", "ids"],
                )

    return docs.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary")


def id_bytes(vocabulary: int) -> int:
    return 2 if vocabulary <= 1 << 16 else 4


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of tokenized documents, and each document's count."""
    n = batch.column("n_tokens").to_numpy()
    data = b"".join(batch.column("ids").to_pylist())
    return np.frombuffer(data, f"<u{len(data) // max(1, int(n.sum())) or 2}"), n


def write_ids(tokens: DataFrame, path: str) -> None:
    """Write a stored table from ``tokenize`` in the coded format; the path must be new."""
    spark = tokens.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            new = np.bincount(_ids(batch)[0], minlength=len(total))
            new[: len(total)] += total
            total = new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counted = tokens.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counted.collect()  # at most one row per vocabulary entry
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    counts[[r["id"] for r in rows]] = [r["n"] for r in rows]
    lengths = code_lengths(counts)
    spark.createDataFrame(
        [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, length int"
    ).coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast((canonical_codes(lengths), lengths))
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, lengths = shared.value
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, n = _ids(batch)
            ends = np.cumsum(n)
            at = 0
            while at < len(n):  # whole documents of about BLOCK_TOKENS ids
                begin = ends[at] - n[at]
                end = max(at + 1, int(np.searchsorted(ends, begin + BLOCK_TOKENS, "right")))
                data, checkpoints = encode_ids(ids[begin : ends[end - 1]], codes, lengths)
                names = batch.column("doc_id").slice(at, end - at)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([done]),
                        pa.array([int(ends[end - 1] - begin)]),
                        pa.array([data], pa.binary()),
                        pa.array([checkpoints.astype("<u8" if checkpoints[-1] >> 32 else "<u4").tobytes()], pa.binary()),
                        pa.array([names.to_pylist()], pa.list_(names.type)),
                        pa.array([n[at:end].tolist()], pa.list_(pa.int64())),
                    ],
                    names=["part", "before", "n_tokens", "coded", "checkpoints", "doc_ids", "doc_tokens"],
                )
                done, at = done + int(ends[end - 1] - begin), end

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        tokens.repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            encode,
            "part int, before long, n_tokens long, coded binary, checkpoints binary, "
            f"doc_ids array<{kind}>, doc_tokens array<long>",
        )
        .write.option("compression", "none")  # the ids are coded already
        .parquet(f"{path}/blocks")
    )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder: doc_id, start (ids of all documents before), n_tokens, ids (32-bit)."""
    codes = spark.read.parquet(f"{path}/codes").collect()  # at most one row per vocabulary entry
    lengths = np.zeros(max((r["id"] for r in codes), default=0) + 1, np.uint8)
    lengths[[r["id"] for r in codes]] = [r["length"] for r in codes]
    shared = spark.sparkContext.broadcast(decoding_table(lengths))
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in range(batch.num_rows):
                row = {name: batch.column(name)[b] for name in batch.schema.names}
                n, marks = row["n_tokens"].as_py(), row["checkpoints"].as_py()
                marks = np.frombuffer(marks, f"<u{len(marks) // -(-n // STEP)}")
                ids = decode_ids(row["coded"].as_py(), marks, n, *shared.value).astype("<u4").tobytes()
                docs = row["doc_ids"].values
                ends = np.cumsum(row["doc_tokens"].values.to_numpy())
                begins = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        docs,
                        pa.array([row["part"].as_py()] * len(docs), pa.int32()),
                        pa.array(row["before"].as_py() + begins),
                        row["doc_tokens"].values,
                        pa.array([ids[4 * x : 4 * y] for x, y in zip(begins.tolist(), ends.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "part", "begin", "n_tokens", "ids"],
                )

    docs = blocks.mapInArrow(decode, f"doc_id {kind}, part int, begin long, n_tokens long, ids binary")
    # Ids before each part: one row per written partition.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before_part") + F.col("begin")).alias("start"), "n_tokens", "ids"
    )
