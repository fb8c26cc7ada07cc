"""Near-duplicate documents: SetSketch registers, banding, then exact sets.

A document is the set of its distinct word shingles.  Its sketch has one register
per hash function: the smallest hash of the set on an exponential scale, truncated
to a small integer.  Sketches of parts merge by the larger register, and two sets
agree in a register about as often as they overlap.

1. Documents with equal sets form one class; its smallest id stands for it.
2. Classes that agree in all registers of a band fall into one candidate group
   (a chain of shared bands counts), with number and width of the bands derived
   from the threshold so that a pair at it is missed less than once in 80,000.
3. Inside a group every pair that may still join two components is judged: first
   by the likelihood of its register comparisons, then by its full sets.  Linked
   documents are not compared with each other again, so a group of many similar
   texts costs about one pass per document, not all pairs.
4. Groups too large for one task are split into chunks that share a few documents.
   Between chunks only documents that share a band and are not joined yet can still
   be linked: their sketches are compared band by band, in blocks of bounded size,
   and what they leave open is judged by full sets, two blocks at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import id_and_text, stored
from loglens.llm.components import components
from loglens.llm.hashing import U, buffers, mix, slices, window_hashes, word_hashes, word_spans

SHINGLE_WORDS = 5
PERCENT = 85  # least intersection, in percent of the union
MISSED = 1.2e-5  # largest chance that a pair at the threshold shares no band
MOST_REGISTERS = 150
SCALE = 1.02  # ratio of neighbouring register values
CHUNK_DOCS, CHUNK_SHINGLES = 4096, 4_000_000
SLICE_BYTES = 1 << 20  # hashing takes about 50 bytes of memory for each byte of a slice


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and registers in each: the widest bands that ``MOST_REGISTERS`` allow.

    Wide bands bring fewer dissimilar texts together.  Below about 7 percent even
    bands of one register need more registers than that, and get them.
    """
    for width in range(12, 0, -1):
        same = min((percent / 100) ** width, 1 - 1e-9)
        bands = math.ceil(math.log(MISSED) / math.log1p(-same))
        if bands * width <= MOST_REGISTERS:
            break
    return bands, width


def _factors(n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, n, dtype=U) * U(2) + U(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    data, starts = buffers(texts)
    begin, end, firsts = word_spans(data, starts)
    words = word_hashes(data, begin, end, fold_case=True)
    runs = window_hashes(words, size)
    out = []
    for a, b in zip(firsts.tolist(), firsts[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(window_hashes(words[a:b], b - a, 3) if b > a else np.zeros(0, U))
    return out


def registers(sets: list[np.ndarray], n: int = MOST_REGISTERS) -> np.ndarray:
    """One row of ``n`` registers per non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((n, len(sets)), U)
    with np.errstate(over="ignore"):
        for i, f in enumerate(_factors(n)):
            least[i] = np.minimum.reduceat(values * f, starts)
    exponential = -np.log1p(-(least.T.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-16))
    return np.clip(np.floor(1 - np.log(exponential) / math.log(SCALE)), 0, 65535).astype("<u2")


def _same_share(x: np.ndarray) -> np.ndarray:
    """Chance that a register is decided by a part ``x`` of the union, on the truncated scale."""
    return -np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / math.log(SCALE)


def may_link(one: np.ndarray, n: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Pairs not ruled out by size or by the joint likelihood of their registers.

    Compares the likelihood of the threshold similarity with that of one clearly
    below it; a true pair is ruled out with a chance below exp(-14).
    """
    most = np.minimum(n, sizes) / np.maximum(n, sizes)
    v = sizes / (n + sizes)
    more, less = (one > others).sum(axis=1), (one < others).sum(axis=1)
    logs = []
    for j in (percent / 100, percent / 100 - 0.25):
        j = np.minimum(j, most)
        a, b = _same_share(1 - v - v * j), _same_share(v - (1 - v) * j)
        a, b = np.clip(a, 1e-4, 1), np.clip(b, 1e-4, 1)
        logs.append(more * np.log(a) + less * np.log(b) + (len(one) - more - less) * np.log(np.clip(1 - a - b, 1e-4, 1)))
    return (100 * most >= percent - 1e-9) & (logs[1] - logs[0] < 14)


def link_group(names: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join what belongs together: fewer than there are documents.

    A search starts anywhere and takes out all that it reaches.
    """
    sizes = np.array(list(map(len, sets)))
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    flags = np.zeros(codes.max() + 1, bool)

    def partners(i: int, among: np.ndarray) -> np.ndarray:
        among = among[may_link(sketches[i], sizes[i], sketches[among], sizes[among], percent)]
        if not len(among):
            return among
        own = codes[bounds[i] : bounds[i + 1]]
        flags[own] = True
        n = sizes[among]
        at = np.repeat(bounds[among] - np.cumsum(n) + n, n) + np.arange(n.sum())
        both = np.add.reduceat(flags[codes[at]].astype(np.int64), np.cumsum(n) - n)
        flags[own] = False
        return among[100 * both >= percent * (n + sizes[i] - both)]

    links = []
    left = np.arange(len(names))
    while len(left):
        found, left = [left[0]], left[1:]
        while found and len(left):
            i = found.pop()
            new = partners(i, left)
            links += [(names[i], names[j]) for j in new]
            found += new.tolist()
            left = np.setdiff1d(left, new, assume_unique=True)
    return links


def sketch_documents(texts: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, its sketch and the band keys for a threshold."""
    n_bands, width = banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text"), SLICE_BYTES):
                sets = shingle_sets(part, size)
                full = [s for s in sets if len(s)]
                values = registers(full, n_bands * width) if full else np.zeros((0, n_bands * width), "<u2")
                with np.errstate(over="ignore"):
                    bands = [
                        window_hashes(mix(row.astype(U) + U(1)), width)[::width]
                        + np.arange(n_bands, dtype=U)
                        for row in values
                    ]
                    digests = [(s.sum(dtype=U), mix(s + U(9)).sum(dtype=U)) for s in sets]
                sketch, keys = iter(values), iter(bands)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(part)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([d[0] for d in digests], U).view(np.int64)),
                        pa.array(np.array([d[1] for d in digests], U).view(np.int64)),
                        pa.array([next(sketch).tobytes() if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(keys).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "sketch", "bands"],
                )

    return texts.mapInArrow(
        run, "doc_id long, n_shingles long, digest_a long, digest_b long, sketch binary, bands array<long>"
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list]]:
    """Neighbouring rows with equal first two columns, and the other columns of each."""
    current, held = None, []
    for batch in batches:
        for a, b, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) != current:
                if held:
                    yield current, held
                current, held = (a, b), []
            held.append(row)
    if held:
        yield current, held


def _link_chunks(rows: DataFrame, percent: int) -> DataFrame:
    """Links inside each (unit, chunk) of rows with text and sketch."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text"), SLICE_BYTES):
                sets = pa.array([s.tobytes() for s in shingle_sets(part)], pa.binary())
                rest = [batch.column(c).slice(at, len(part)) for c in ("unit", "chunks", "doc_id", "sketch")]
                yield pa.RecordBatch.from_arrays([*rest, sets], names=["unit", "chunks", "doc_id", "sketch", "set"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in _groups(batches):
            names, sketches, sets = zip(*held)
            found = link_group(
                np.array(names),
                [np.frombuffer(s, U) for s in sets],
                np.frombuffer(b"".join(sketches), "<u2").reshape(len(held), -1),
                percent,
            )
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (
        rows.select("unit", "chunks", "doc_id", "sketch", "text")
        .mapInArrow(to_sets, "unit long, chunks array<long>, doc_id long, sketch binary, set binary")
        .select("unit", F.explode("chunks").alias("chunk"), "doc_id", "sketch", "set")
        .repartition(parts, "unit", "chunk")
        .sortWithinPartitions("unit", "chunk")
        .mapInArrow(link, "a long, b long")
    )


def _numbered(seed: int, n: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), n)


def _open_pairs(docs: DataFrame, keys: DataFrame, percent: int, block_docs: int) -> DataFrame:
    """Which documents must still be compared: unit, x, y, doc_id for each pair of blocks x <= y.

    ``docs`` has doc_id, unit, component, block, n_shingles and sketch.  Two
    documents of different components that share a key and are not ruled out by
    their sketches appear together under their two blocks.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = stored(docs.select("doc_id", "component").join(keys, "doc_id"), "split-bands")
    # The largest component of a key is not compared with itself, so only the others multiply.
    per_key = stored(
        shared.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(F.max_by("component", "count").alias("main"), F.max("count").alias("most"), F.sum("count").alias("all"))
        .filter("all > most")
        .select(
            "key",
            "main",
            F.ceil((F.col("all") - F.col("most")) / F.lit(block_docs)).cast("long").alias("n"),
            F.ceil(F.col("most") / F.lit(block_docs)).cast("long").alias("m"),
        ),
        "open-bands",
    )
    own = F.when(F.col("component") == F.col("main"), F.col("n") + _numbered(2, F.col("m"))).otherwise(_numbered(2, F.col("n")))
    last = F.when(F.col("own") < F.col("n"), F.col("n") + F.col("m") - 1).otherwise(F.col("n") - 1)
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), last), lambda k: F.xxhash64(F.least(k, F.col("own")), F.greatest(k, F.col("own")))
    )
    placed = shared.join(per_key, "key").withColumn("own", own).select("key", F.explode(cells).alias("cell"), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in _groups(batches):
            names, units, joined, blocks, sizes, sketches = zip(*held)
            names, joined, sizes = np.array(names), np.array(joined), np.array(sizes)
            values = np.frombuffer(b"".join(sketches), "<u2").reshape(len(held), -1)
            blocks, codes = np.unique(np.array(blocks), return_inverse=True)
            meets = np.zeros((len(held), len(blocks)), bool)
            for i in range(len(held) - 1):
                among = i + 1 + np.flatnonzero(joined[i + 1 :] != joined[i])
                if len(among):
                    among = among[may_link(values[i], sizes[i], values[among], sizes[among], percent)]
                    meets[i, codes[among]] = True
                    meets[among, codes[i]] = True
            doc, other = np.nonzero(meets)
            if len(doc):
                one, two = blocks[codes[doc]], blocks[other]
                columns = [np.full(len(doc), units[0]), np.minimum(one, two), np.maximum(one, two), names[doc]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["unit", "x", "y", "doc_id"])

    return (
        placed.join(docs, "doc_id")
        .select("key", "cell", "doc_id", "unit", "component", "block", "n_shingles", "sketch")
        .repartition(parts, "key", "cell")
        .sortWithinPartitions("key", "cell")
        .mapInArrow(compare, "unit long, x long, y long, doc_id long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, percent: int = PERCENT, chunk_docs: int = CHUNK_DOCS, chunk_shingles: int = CHUNK_SHINGLES
) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id reachable), kept.

    Words are runs of bytes other than ASCII white space, A-Z folded.  Documents
    are linked if 100 * intersection >= percent * union of their shingle sets.
    Null and empty texts are linked with nothing.  Rows without an id are left
    out; rows that repeat an id are one document and all returned.
    """
    texts = id_and_text(docs).filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketches = stored(sketch_documents(texts, percent), "sketches")
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = stored(sketches.filter("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("unit")), "classes")
    chosen = stored(
        sketches.join(classes.withColumnRenamed("unit", "doc_id"), [*digest, "doc_id"], "left_semi").dropDuplicates(["doc_id"]),
        "chosen",
    )
    keys = chosen.select("doc_id", F.explode("bands").alias("key"))
    first = stored(
        keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).filter("a < z").select("key", "a"),
        "shared-bands",
    )
    candidates = components(keys.join(first, "key").select("a", F.col("doc_id").alias("b")))
    candidates = stored(candidates.withColumnsRenamed({"node": "doc_id", "component": "unit"}), "candidates")
    members = candidates.join(chosen.select("doc_id", "n_shingles", "sketch"), "doc_id")
    # Chunks by number and size of documents; about 16 documents lie in all chunks of a group.
    chunks = F.greatest(
        F.ceil(F.col("docs") / F.lit(chunk_docs)), F.ceil(F.col("shingles") / F.lit(chunk_shingles)), F.lit(1)
    ).cast("long")
    counts = [F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("shingles")]
    sizes = stored(
        members.groupBy("unit").agg(*counts).select("unit", "docs", chunks.alias("n")), "groups"
    )
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("n") - 1)
    common = (F.col("n") > 1) & (F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.col("docs")) < 16)
    placed = members.join(sizes, "unit").select(
        "doc_id",
        "unit",
        "n_shingles",
        "sketch",
        "n",
        F.when(common, everywhere).otherwise(F.array(F.pmod(F.xxhash64("doc_id"), F.col("n")))).alias("chunks"),
    )
    links = stored(_link_chunks(placed.join(texts, "doc_id"), percent), "verified")
    found = stored(components(links), "components")

    if sizes.filter("n > 1").limit(1).count():
        split = placed.filter("n > 1").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        split = stored(split.withColumn("component", F.coalesce("component", "doc_id")), "split")
        largest = (
            split.groupBy("unit", "component").count().groupBy("unit").agg(F.max_by("component", "count").alias("largest"))
        )
        split = stored(
            split.join(largest, "unit").withColumn("open", F.col("component") != F.col("largest")), "open-documents"
        )
        # Documents outside the largest component have blocks of their own, with numbers below 0.
        blocks = split.groupBy("unit", "open").agg(*counts).select("unit", "open", chunks.alias("blocks"))
        number = _numbered(3, F.col("blocks"))
        split = stored(
            split.join(blocks, ["unit", "open"]).select(
                "doc_id", "unit", "component", F.when(F.col("open"), -1 - number).otherwise(number).alias("block"), "n_shingles", "sketch"
            ),
            "blocks",
        )
        pairs = _open_pairs(split, keys, percent, chunk_docs)
        again = pairs.groupBy("doc_id", "unit").agg(F.collect_set(F.xxhash64("x", "y")).alias("chunks"))
        again = stored(again, "open-pairs").join(split.select("doc_id", "sketch"), "doc_id")
        more = _link_chunks(again.join(texts, "doc_id"), percent)
        found = stored(components(links.unionByName(more)), "components")

    units = classes.join(found.withColumnRenamed("node", "unit"), "unit", "left").select(
        *digest, F.coalesce("component", "unit").alias("component_id")
    )
    units = stored(units, "units")
    return sketches.select("doc_id", *digest).join(units, digest, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
