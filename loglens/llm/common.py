"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc
import string
import sys
import threading
import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import fresh_path

_OTHER_ASCII = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
WHITE_SPACE = r"[\x20\x09-\x0D]+"
BROADCAST_ROWS = 1_000_000
IDLE_SECONDS = 4
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 2 << 20


def words(text: Column | str) -> Column:
    """Words of a text: runs of a-z, 0-9 and non-ASCII characters, A-Z folded to a-z.

    A null text has no words.
    """
    plain = F.translate(
        F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
        string.ascii_uppercase + _OTHER_ASCII,
        string.ascii_lowercase + " " * len(_OTHER_ASCII),
    )
    return F.array_remove(F.split(plain, " "), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row.

    Inside a higher-order function Spark would otherwise evaluate an inlined
    expression again for every element.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the cluster's shared folder and read it back.

    Cuts the lineage: later steps read the files, also after losing executors.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast only if it has at most ``most_rows`` rows.

    Above that the join is left to Spark, which shuffles both sides.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in batches of about 2 MB, unless it has a limit of its own.

    Spark's own limit is 64 MB, and each task holds a batch or more in the JVM and
    again in its Python worker.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator reads, under fixed names, null text as empty."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


_kept: dict = {}
_watch: threading.Thread | None = None


def _give_back_memory() -> None:
    """Return freed memory to the system, where the C library can, instead of holding it for later."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _forget_when_idle() -> None:
    """Drop the kept values once no running task has held one for a few seconds."""
    idle = 0
    while idle < IDLE_SECONDS:
        time.sleep(1)
        # Besides a task: the two containers, the loop's name and the call itself.
        used = any(sys.getrefcount(value) > 4 for value in list(_kept.values()))
        idle = 0 if used else idle + 1
    _kept.clear()
    _give_back_memory()


def kept(key, build: Callable):
    """What ``build()`` returns, kept between the tasks of one Python worker.

    Only the last key's value stays, so the caches of several operators never
    lie in a worker's memory together, nor does what an earlier one has freed.
    A worker without tasks gives the memory back soon, for steps that run without Python.
    """
    global _watch
    value = _kept.get(key)
    if value is None:
        _kept.clear()
        _give_back_memory()
        value = _kept[key] = build()
    if not (_watch and _watch.is_alive()):
        _watch = threading.Thread(target=_forget_when_idle, daemon=True)
        _watch.start()
    return value
