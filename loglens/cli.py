"""Command line: ``python -m loglens <input> <output> <mode> [options]``.

Reads raw text log files (a file, folder or glob; plain or gzip), computes
report ``mode`` (1-4) and writes it to ``output``, which must not exist.
Lines read from text carry no id, so every line read counts once.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loglens.operators import reports as R
from loglens.operators.parse import with_fields
from loglens.params import CODE_DEFAULTS, ReportParams
from loglens.plans.modes import mode_report, write_mode_report
from loglens.sources.text import read_logs


def parse_args(argv):
    d = CODE_DEFAULTS
    p = argparse.ArgumentParser(prog="loglens", description=__doc__.split("\n\n")[0])
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("mode", type=int, choices=(1, 2, 3, 4))
    p.add_argument("--pattern", default=d.pattern, help="search pattern, Java regular expression")
    p.add_argument("--start", default=d.start, help="window start and interval origin, HH:mm:ss.SSS")
    p.add_argument("--end", default=d.end, help="window end, HH:mm:ss.SSS")
    p.add_argument("--minutes", type=int, default=d.minutes, help="interval width in minutes")
    p.add_argument("--files", type=int, default=d.num_files, help="number of report files")
    p.add_argument("--strict", action="store_true", help="fail on a line the report cannot read")
    return p.parse_args(argv)


def run(args, spark: SparkSession) -> None:
    params = ReportParams(args.pattern, args.start, args.end, args.minutes, args.files)
    logs = with_fields(read_logs(spark, args.input, with_source=False))
    if args.strict:
        logs = R.fail_on_malformed(logs, args.mode, params)
    write_mode_report(mode_report(logs, args.mode, params, key=None), args.mode, args.output, params.num_files)


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if spark is None:
        from loglens.session import build_session

        spark = SparkSession.getActiveSession() or build_session()
    run(args, spark)
    return 0
