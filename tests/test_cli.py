"""The command line on a small text log file (lines made up for the test)."""

from __future__ import annotations

import glob
import os

import pytest

from loglens.cli import main

G = "ae0bf1cg2A5fZ9w"
LINES = [
    f"11:05:00.000 [main] ERROR - {G}",
    f"11:06:00.000 [main] INFO  - {G}",
    "11:07:00.000 [main] WARN  - plain",
    f"16:00:00.000 [main] DEBUG - {G}",
]


def _read(path):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))


@pytest.fixture()
def logfile(tmp_path):
    p = tmp_path / "app.log"
    p.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    return str(p)


def test_mode1_from_text(spark, tmp_path, logfile):
    out = str(tmp_path / "m1")
    main([logfile, out, "1", "--start", "11:04:23.777", "--end", "15:48:08.258"], spark)
    assert _read(out).splitlines() == ["DEBUG\t0", "ERROR\t1", "INFO\t1", "WARN\t0"]


def test_mode2_and_3_from_text(spark, tmp_path, logfile):
    out2, out3 = str(tmp_path / "m2"), str(tmp_path / "m3")
    main([logfile, out2, "2", "--start", "11:04:23.777", "--minutes", "5"], spark)
    assert _read(out2).splitlines() == ["11:04:23.777 - 11:09:23.777,1"]
    main([logfile, out3, "3"], spark)
    assert _read(out3).splitlines() == ["INFO,1", "WARN,1", "DEBUG,1", "ERROR,1"]


def test_bad_time_is_refused(spark, tmp_path, logfile):
    with pytest.raises(ValueError):
        main([logfile, str(tmp_path / "x"), "1", "--start", "25:00:00.000"], spark)
