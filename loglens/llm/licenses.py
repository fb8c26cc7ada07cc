"""License notices in documents: named phrases, short notices, and an exact set-similarity join.

Short notices differ in a single word, such as the license's name, so all their
words must stand together and in order to give the license's label.  The join compares
text blocks with all license templates as sets of words and finds every block that
holds at least ``threshold`` of a template's words.  Words are
ordered by how many documents hold them, rarest first.  A block that meets the
threshold must hold one of a template's few rarest words (prefix filter), must
be large enough (length filter), and the rank of the first template word it
holds bounds how many can follow (positional filter).  What is left is counted
exactly.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import bound, id_and_text, words

PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}

# Opening words of widely used license notices, by the label a match gives.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "mit-notice": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License as published by the Free Software Foundation",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
THRESHOLD = 0.8
SHORT_WORDS = 20  # notices below this length must stand word for word


def _word_list(text: str) -> list[str]:
    """The text's words, folded as document words are."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _fold(text))


def template_words(templates: dict[str, str]) -> dict[str, list[str]]:
    """Each template's distinct words."""
    return {k: sorted(set(w)) for k, t in templates.items() if (w := _word_list(t))}


def _fold(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def _places(w: Column, phrase: tuple[str, ...]) -> Column:
    """Word numbers at which the phrase starts."""
    k = len(phrase)
    none = F.array().cast("array<int>")
    return F.when(
        F.array_contains(w, phrase[0]) & (F.size(w) >= k),
        F.filter(
            F.sequence(F.lit(0), F.greatest(F.size(w) - k, F.lit(0))),
            lambda i: F.slice(w, i + 1, k) == _strings(list(phrase)),
        ),
    ).otherwise(none)


def _stands(w: Column, notice: list[str]) -> Column:
    """Whether the notice stands in the words; its longest words are looked up first."""
    has_all = reduce(and_, (F.array_contains(w, x) for x in sorted(set(notice), key=lambda x: (-len(x), x))))
    return F.when(has_all, F.size(_places(w, tuple(notice))) > 0).otherwise(False)


def template_matches(docs: DataFrame, templates: dict[str, str], threshold: float = THRESHOLD) -> DataFrame:
    """Every (doc_id, block, label, containment) with containment >= threshold.

    Blocks are runs of twice the longest template's length, each overlapping the
    next by half, so a notice of template length lies whole in one of them.
    """
    by_label = template_words(templates)
    known = sorted({w for ws in by_label.values() for w in ws})
    block = 2 * max(len(_word_list(template)) for template in templates.values())
    texts = docs.select("doc_id", words("text").alias("w"))
    counted = texts.select(F.explode(F.array_intersect("w", _strings(known))).alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in counted.collect()}  # at most one row per template word
    ordered = {k: sorted(ws, key=lambda w: (frequency.get(w, 0), w)) for k, ws in by_label.items()}
    need = {k: math.ceil(threshold * len(ws) - 1e-9) for k, ws in ordered.items()}
    prefixes = {k: ws[: len(ws) - need[k] + 1] for k, ws in ordered.items()}
    first_words = sorted({w for ws in prefixes.values() for w in ws})


    def cut(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - 1, F.lit(0)), F.lit(block // 2))
        return F.transform(starts, lambda i: F.array_distinct(F.slice(w, i + 1, block)))

    blocks = (
        texts.filter(F.arrays_overlap("w", _strings(first_words)))
        .select(
            "doc_id",
            F.posexplode(bound(F.col("w"), cut)).alias("block", "w"),
        )
        .filter(F.arrays_overlap("w", _strings(first_words)))
    )
    found = []
    for label, ws in ordered.items():
        n = len(ws)
        rank = F.coalesce(  # of the rarest template word that the block holds
            *(F.when(F.array_contains("w", x), F.lit(i)) for i, x in enumerate(prefixes[label])), F.lit(n)
        )
        fits = (F.size("w") >= need[label]) & (n - rank >= need[label])
        share = F.when(fits, F.size(F.array_intersect("w", _strings(ws))) / F.lit(n))
        found.append(F.struct(F.lit(label).alias("label"), share.alias("containment")))
    return (
        blocks.select("doc_id", "block", F.explode(F.array(*found)).alias("m"))
        .select("doc_id", "block", "m.*")
        .filter(F.col("containment") >= F.lit(threshold))
    )


def license_scan(docs: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Per input row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, similar.

    ``n_base`` counts the places where a known phrase's words stand together and
    ``first_word``/``last_word`` are the first and last of them; ``labels`` adds
    those of matching templates.  ``score`` is 1 where a phrase or short notice stands, else the
    best containment of a longer one, else 0.  ``similar`` names every template, short ones
included, of whose words a block holds ``threshold`` or more.  Null and empty texts have no words and no labels.
    """
    docs = id_and_text(docs)
    notices = {k: w for k, t in templates.items() if 0 < len(w := _word_list(t)) < SHORT_WORDS}
    worded = {k: t for k, t in templates.items() if _word_list(t)}
    longer = F.col("label").isin([k for k in worded if k not in notices])
    per_phrase = docs.select(
        "doc_id",
        bound(
            words("text"),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                *(_places(w, p).alias(label) for p, label in PHRASES.items()),
                F.array_compact(
                    F.array(F.lit(None).cast("string"), *(F.when(_stands(w, n), F.lit(k)) for k, n in notices.items()))
                ).alias("notices"),
            ),
        ).alias("s"),
    ).select("doc_id", "s.*")
    labels = list(PHRASES.values())
    places = F.concat(*labels)
    base = F.filter(F.array(*(F.when(F.size(x) > 0, F.lit(x)) for x in labels)), lambda x: x.isNotNull())
    if worded:
        matches = template_matches(docs, worded, threshold)
    else:
        matches = docs.sparkSession.createDataFrame([], docs.select("doc_id").schema.add("label", "string").add("containment", "double"))
    matched = matches.groupBy("doc_id").agg(
        F.collect_set("label").alias("similar"),
        F.collect_set(F.when(longer, F.col("label"))).alias("found"),
        F.max(F.when(longer, F.col("containment"))).alias("best"),
    )
    return (
        per_phrase.select(
            "doc_id",
            "n_words",
            F.size(places).cast("long").alias("n_base"),
            F.array_min(places).cast("long").alias("first_word"),
            F.array_max(places).cast("long").alias("last_word"),
            F.array_sort(base).alias("base"),
            "notices",
        )
        .join(matched, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            F.array_join("base", ",").alias("base_labels"),
            F.array_join(
                F.array_sort(
                    F.array_union(F.array_union("base", "notices"), F.coalesce("found", F.array().cast("array<string>")))
                ),
                ",",
            ).alias("labels"),
            F.when((F.col("n_base") > 0) | (F.size("notices") > 0), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
            F.coalesce(F.array_join(F.array_sort("similar"), ","), F.lit("")).alias("similar"),
        )
    )
