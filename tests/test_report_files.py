"""Report files: separators, quoting and exact round trips on awkward keys.

The keys are made up for the test.
"""

from __future__ import annotations

import pytest

from loglens.params import ReportParams
from loglens.sources.reports import read_report, write_report
from tests.conftest import rows_of_spark

KEYS = ["INFO", "a,b", 'q"t', "tab\there", "back\\slash", "cr\r", "", " lead", "trail ", "\\\"mix", "emoji\U0001F600", "line\nfeed"]


@pytest.mark.parametrize("sep", [",", "\t"])
@pytest.mark.parametrize("num_files", [1, 3])
def test_round_trip_is_exact(spark, tmp_path, sep, num_files):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(KEYS)], "level string, n bigint")
    path = str(tmp_path / "r")
    write_report(df, path, sep, num_files)
    back = read_report(spark, path, "level string, n bigint", sep)
    assert rows_of_spark(back) == rows_of_spark(df)


def test_bad_parameters_fail_before_any_job():
    with pytest.raises(ValueError):
        ReportParams(start="9:00:00.000")
    with pytest.raises(ValueError):
        ReportParams(end="24:00:00.000")
    with pytest.raises(ValueError):
        ReportParams(minutes=0)
    with pytest.raises(ValueError):
        ReportParams(num_files=0)


def test_empty_input_gives_an_empty_report(spark, tmp_path):
    from loglens.operators import reports as R
    from loglens.operators.parse import with_fields

    empty = with_fields(spark.createDataFrame([], "line_id long, line string"))
    path = str(tmp_path / "e")
    write_report(R.level_distribution(empty), path, "\t")
    assert (tmp_path / "e" / "_SUCCESS").exists()
    assert read_report(spark, path, "level string, n bigint", "\t").count() == 0


def test_text_scan_reads_gzip_crlf_and_skips_hidden_files(spark, tmp_path):
    import gzip

    from loglens.sources.text import read_logs

    root = tmp_path / "logs"
    root.mkdir()
    # made-up lines for the test: CRLF endings, an empty line, a carriage return inside a line
    (root / "a.log").write_bytes(b"one\r\n\r\ntw\ro\n")
    with gzip.open(root / "b.log.gz", "wb") as f:
        f.write("gé\nzip\n".encode())
    (root / "_skip.log").write_bytes(b"hidden\n")
    (root / ".skip.log").write_bytes(b"hidden\n")
    got = sorted((r["source"].rsplit("/", 1)[1], r["line"]) for r in read_logs(spark, str(root)).collect())
    assert got == [("a.log", ""), ("a.log", "one"), ("a.log", "tw\ro"), ("b.log.gz", "gé"), ("b.log.gz", "zip")]
