"""Readers and writers: the parquet tables, raw text log files and reports."""

from loglens.sources.tables import read_table
from loglens.sources.text import read_logs
from loglens.sources.reports import read_report, write_report

__all__ = ["read_table", "read_logs", "read_report", "write_report"]
