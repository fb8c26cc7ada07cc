"""Exact deduplication by deterministic block naming.

A document's text (white-space runs folded to one space) is cut into blocks of
fixed size.  Equal blocks are brought together by sorting and share one integer
name; then adjacent names are paired and the pairs named the same way, halving
the number of names per document until one is left.  Two documents end with the
same name exactly when their texts are equal: contents are compared, never
hashes of them.

A name is the smallest place (row number of a document, in order of reading) at
which its content occurs, so it does not depend on how the data are partitioned.
Copies of a very frequent block are first named within one of many salts and
only the first of each salt is compared further, so no task gathers them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.common import WHITE_SPACE, id_and_text, stored

BLOCK_CHARS = 16_384


def _name(rows: DataFrame, content: list[str], carried: list[str]) -> DataFrame:
    """Give rows of equal ``content`` the same ``name``, smallest id and count.

    ``rows`` needs ``row`` and ``doc_id``; the result has the carried columns.
    """
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same = Window.partitionBy(*content)
    return (
        rows.groupBy(*content, F.pmod(F.xxhash64("row"), F.lit(salts)).alias("salt"))
        .agg(
            F.min("row").alias("name"),
            F.min("doc_id").alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
            F.collect_list(F.struct(*carried)).alias("rows"),
        )
        .select(
            F.min("name").over(same).alias("name"),
            F.min("keep_id").over(same).alias("keep_id"),
            F.sum("group_size").over(same).alias("group_size"),
            "rows",
        )
        .select(F.explode("rows").alias("r"), "name", "keep_id", "group_size")
        .select("r.*", "name", "keep_id", "group_size")
    )


def name_documents(docs: DataFrame, normal: Column, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: its id, text digest, group name, smallest id and size.

    ``normal`` is the text to compare.  Documents of one block are named in one
    step; only longer ones go through the pairing rounds, whose rows are integers.
    """
    text = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), normal.alias("text"))
    blocks = F.greatest(F.lit(1), F.ceil(F.char_length("text") / F.lit(block_chars))).cast("int")
    first = text.select("doc_id", "row", blocks.alias("blocks"), F.sha2("text", 256).alias("text_sha256"), "text")
    cut = first.select(
        "doc_id",
        "row",
        "blocks",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.col("blocks") - 1),
                lambda i: F.struct(
                    F.substring(F.col("text"), i * block_chars + 1, F.lit(block_chars)).alias("block"),
                    F.when(i == 0, F.col("text_sha256")).alias("text_sha256"),
                ),
            )
        ).alias("at", "b"),
    ).select("doc_id", "row", "blocks", "at", "b.*", (F.col("blocks") == 1).alias("whole"))
    carried = ["doc_id", "row", "blocks", "at", "text_sha256"]
    named = stored(_name(cut, ["whole", "block"], carried), "named-blocks")
    done = named.filter("blocks = 1").select("doc_id", "text_sha256", "name", "keep_id", "group_size")

    longer = named.filter("blocks > 1")
    left = longer.agg(F.max("blocks")).first()[0] or 1
    if left == 1:
        return done
    level = longer.select(*carried, "name")
    while left > 1:
        pairs = level.groupBy("row", (F.col("at") / 2).cast("int").alias("at")).agg(
            F.min("doc_id").alias("doc_id"),
            F.min("blocks").alias("blocks"),
            F.max("text_sha256").alias("text_sha256"),
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left_name"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right_name"),
        )
        level = _name(pairs, ["blocks", "left_name", "right_name"], carried)
        left = (left + 1) // 2
    return done.unionByName(level.select("doc_id", "text_sha256", "name", "keep_id", "group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are after folding each white-space run to a space;
    null counts as empty.  The smallest id of a group is kept.  Rows that repeat
    an id with an equal text all carry ``kept`` (they are the same document); a
    row without an id is kept only if its whole group has none.  An empty table
    gives an empty result.
    """
    rows = name_documents(
        id_and_text(docs, id_col, text_col), F.regexp_replace(F.col("text"), WHITE_SPACE, " ")
    )
    return rows.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
