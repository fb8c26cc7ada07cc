"""End-to-end reports: files written, their format, and their rows."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from loglens.plans import modes as M
from loglens.plans import sql as S
from tests.conftest import duck, rows_of_duck, rows_of_spark, tables_dir

CASES = [
    (M.level_distribution_report, S.LEVEL_DISTRIBUTION_SQL),
    (M.error_interval_report, S.ERRORS_PER_INTERVAL_SQL),
    (M.level_token_report, S.LEVEL_TOKEN_COUNTS_SQL),
    (M.longest_payload_report, S.MAX_PAYLOAD_LENGTH_SQL),
    (M.report_csv_roundtrip, S.LEVEL_TOKEN_COUNTS_SQL),
    (M.report_tsv_roundtrip, S.LEVEL_DISTRIBUTION_SQL),
    (M.all_reports_one_scan, S.ALL_REPORTS_SQL),
    (M.structure_log_lines, S.STRUCTURE_SQL),
    (M.quarantine_job, S.QUARANTINE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_rows(spark, folder, job, sql):
    d = tables_dir(folder)
    assert rows_of_spark(job(spark, d)) == rows_of_duck(duck(d), sql)


def _text(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_mode1_file_is_tab_separated_sorted_and_refuses_overwrite(spark):
    d = tables_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(), "m1")
    M.level_distribution_report(spark, d, out)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    lines = _text(out).splitlines()
    keys = [ln.split("\t")[0] for ln in lines]
    assert all("\t" in ln and "," not in ln for ln in lines)
    assert keys == sorted(keys, key=lambda k: k.encode())
    with pytest.raises(Exception):
        M.level_distribution_report(spark, d, out)


def test_mode3_file_order_is_length_then_bytes(spark):
    d = tables_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(), "m3")
    M.level_token_report(spark, d, out)
    keys = [ln.split(",")[0] for ln in _text(out).splitlines()]
    assert keys == ["INFO", "WARN", "DEBUG", "ERROR"]


def test_several_output_files_keep_key_order(spark):
    from loglens.params import ReportParams

    d = tables_dir("sf0.01")
    out = os.path.join(tempfile.mkdtemp(), "m2")
    M.run_mode(spark, d, 2, ReportParams(start="11:04:23.777", end="15:48:08.258", minutes=5, num_files=3), out)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(parts) == 3
    keys = [ln.split(",")[0] for ln in _text(out).splitlines()]
    assert keys == sorted(keys)


def test_one_scan_writes_a_folder_per_mode(spark, tmp_path):
    d = tables_dir("sf0.001")
    root = str(tmp_path / "all")
    M.all_reports_one_scan(spark, d, root)
    m3 = _text(os.path.join(root, "comma", "report=mode3"))
    assert [ln.split(",")[0] for ln in m3.splitlines()] == ["INFO", "WARN", "DEBUG", "ERROR"]
    m1 = _text(os.path.join(root, "tab", "report=mode1")).splitlines()
    assert all("\t" in ln for ln in m1)
    assert [ln.split("\t")[0] for ln in m1] == sorted((ln.split("\t")[0] for ln in m1), key=lambda k: k.encode())
    assert os.path.isdir(os.path.join(root, "comma", "report=mode2"))
    assert os.path.isdir(os.path.join(root, "tab", "report=mode4"))
