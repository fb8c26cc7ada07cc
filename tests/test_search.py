"""Phrase search from the word index against a search through every line."""

from __future__ import annotations

import pytest

from loglens.operators import search
from loglens.operators.search import find_phrases, write_word_index
from loglens.plans.search import LINE_SEARCH_SQL, line_search_index
from tests.conftest import duck, rows_of_duck, rows_of_spark, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_matches_sql(spark, folder):
    d = tables_dir(folder)
    want = rows_of_duck(duck(d), LINE_SEARCH_SQL)
    assert want and rows_of_spark(line_search_index(spark, d)) == want


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    """Made-up lines, each delivered twice."""
    texts = ["a a a b", "  a  b\r ", "", "   ", "\ta b", "B a", "b", "é a b é", "a " * 3000 + "b"]
    path = str(tmp_path_factory.mktemp("search") / "index")
    rows = spark.createDataFrame(list(enumerate(texts)) * 2, "line_id long, line string")
    write_word_index(rows, path)
    return spark.read.parquet(path), texts


def test_every_place_of_a_phrase_is_found(index):
    table, texts = index
    phrases = ["a a", "a b", "b", "a  b\r", "A", "é", "a a a a", "", " ", "nowhere"]
    want = set()
    for phrase in phrases:
        sought = phrase.split() if "\r" not in phrase else ["a", "b\r"]
        for i, text in enumerate(texts):
            words = [w for w in text.split(" ") if w]
            places = range(len(words) - len(sought) + 1) if sought else ()
            want |= {(phrase, i, k + 1) for k in places if words[k : k + len(sought)] == sought}
    got = [tuple(r) for r in find_phrases(table, phrases).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert find_phrases(table, [" "]).count() == 0


def test_tasks_follow_the_number_of_words(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "TASK_ROWS", 100)
    lines = spark.range(300).selectExpr("id AS line_id", "concat('word a b c d ', id) AS line")
    write_word_index(lines, str(tmp_path / "index"))
    sizes = [r["count"] for r in spark.read.parquet(str(tmp_path / "index")).groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 1800 and max(sizes) <= 400


def test_a_search_reads_only_its_words(index):
    table, _ = index
    plan = find_phrases(table, [f"w{k} x{k}" for k in range(10)])._jdf.queryExecution().toString()
    pushed = plan[plan.rindex("PushedFilters") :]
    assert "EqualTo(word,w0)" in pushed and "GreaterThan" not in pushed


def test_no_lines(spark, tmp_path):
    write_word_index(spark.createDataFrame([], "line_id long, line string"), str(tmp_path / "index"))
    assert find_phrases(spark.read.parquet(str(tmp_path / "index")), ["a b"]).count() == 0
