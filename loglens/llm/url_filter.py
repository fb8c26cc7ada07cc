"""Filter for page addresses: rules for hosts and paths, and a weighted vocabulary.

A rule decides for its host, all subdomains and the paths below its own.  Addresses
without a rule are searched for the vocabulary's terms, all in one pass
(Aho-Corasick).  One strict term, or several different soft ones, block an address.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALLOW, BLOCK = "allow", "block"
# Host and path, and what holds for them.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Terms of sites that hold next to no text worth learning from: alone reason enough to block.
STRICT = (
    "adult", "bets", "betting", "camgirls", "casino", "escort", "gambling", "hentai", "jackpot", "malware", "nsfw",
    "payday-loan", "phishing", "porn", "porno", "spam", "torrent", "viagra", "warez", "xxx",
)
# Terms that ordinary sites also use, but seldom several at once.
SOFT = (
    "bet", "bonus", "cheap", "coupon", "crack", "dating", "deals", "download", "farm", "free", "hot", "keygen", "loan",
    "lottery", "nude", "pills", "poker", "prize", "promo", "replica", "sex", "sexy", "slots", "win", "winner",
)
BLOCKING_WEIGHT = 2
VOCABULARY = dict.fromkeys(SOFT, 1) | dict.fromkeys(STRICT, BLOCKING_WEIGHT)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host (with a port, if any) and the path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        covered = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + rest)
        fits.append(F.when(covered, F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


class TermCounter:
    """Finds the terms of a vocabulary that stand in a text with no letter directly before or behind them."""

    def __init__(self, vocabulary: dict[str, int]):
        self.weights = vocabulary
        self.search = ahocorasick.Automaton()
        for term in vocabulary:
            self.search.add_word(term, term)
        self.search.make_automaton()

    def terms(self, text: str) -> list[str]:
        """The different terms in ``text``, sorted."""
        text = text.lower()
        found = set()
        if self.weights:
            for last, term in self.search.iter(text):
                first = last + 1 - len(term)
                if not text[first - 1 : first].isalpha() and not text[last + 1 : last + 2].isalpha():
                    found.add(term)
        return sorted(found)

    def weight(self, terms: list[str]) -> int:
        return sum(self.weights[t] for t in terms)


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str] = RULES,
    vocabulary: dict[str, int] = VOCABULARY,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Columns: page_id, host, path, rule (null if none fits), verdict, terms, weight.

    The terms are those of the whole address and decide only where no rule does: from
    ``BLOCKING_WEIGHT`` on the verdict is ``block``.  A null or empty address has none
    and is allowed.  Every row gets a verdict, also one that repeats an id.
    """
    host, path = host_and_path(pages[url_col])
    urls = pages.select(pages[id_col].alias("page_id"), pages[url_col].alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(vocabulary)
        for batch in batches:
            terms = [counter.terms(u or "") for u in batch.column("url").to_pylist()]
            weights = [counter.weight(t) for t in terms]
            verdict = [
                rules[r] if r else BLOCK if w >= BLOCKING_WEIGHT else ALLOW
                for r, w in zip(batch.column("rule").to_pylist(), weights)
            ]
            columns = [batch.column(c) for c in ("page_id", "host", "path", "rule")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(verdict, pa.string()), pa.array(terms, pa.list_(pa.string())), pa.array(weights, pa.int32())],
                names=["page_id", "host", "path", "rule", "verdict", "terms", "weight"],
            )

    schema = T.StructType([urls.schema["page_id"], *(urls.schema[c] for c in ("host", "path", "rule"))])
    schema = schema.add("verdict", "string").add("terms", T.ArrayType(T.StringType())).add("weight", T.IntegerType())
    return urls.mapInArrow(run, schema)
