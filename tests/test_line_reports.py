"""Line jobs against DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from loglens.plans import lines as L
from loglens.plans import sql as S
from tests.conftest import duck, rows_of_duck, rows_of_spark, tables_dir

CASES = [
    (L.parse_logs, S.PARSE_LOGS_SQL),
    (L.level_tokens, S.LEVEL_TOKENS_SQL),
    (L.with_interval, S.WITH_INTERVAL_SQL),
    (L.filter_pattern, S.FILTER_PATTERN_SQL),
    (L.filter_level, S.FILTER_LEVEL_SQL),
    (L.filter_window, S.FILTER_WINDOW_SQL),
    (L.level_distribution, S.LEVEL_DISTRIBUTION_SQL),
    (L.errors_per_interval, S.ERRORS_PER_INTERVAL_SQL),
    (L.error_intervals_in_window, S.ERROR_INTERVALS_IN_WINDOW_SQL),
    (L.level_token_counts, S.LEVEL_TOKEN_COUNTS_SQL),
    (L.max_payload_length, S.MAX_PAYLOAD_LENGTH_SQL),
    (L.utf16_length_by_level, S.UTF16_LENGTH_BY_LEVEL_SQL),
    (L.level_distribution_by_interval, S.LEVEL_DISTRIBUTION_BY_INTERVAL_SQL),
    (L.rank_error_intervals, S.RANK_ERROR_INTERVALS_SQL),
    (L.top_k_error_intervals, S.TOP_K_ERROR_INTERVALS_SQL),
    (L.level_line_counts, S.LEVEL_LINE_COUNTS_SQL),
    (L.longest_match_by_level, S.LONGEST_MATCH_BY_LEVEL_SQL),
    (L.order_report, S.ORDER_REPORT_SQL),
    (L.match_rate_by_level, S.MATCH_RATE_BY_LEVEL_SQL),
    (L.nonstandard_level_values, S.NONSTANDARD_LEVEL_VALUES_SQL),
    (L.exact_distinct_payloads_per_level, S.EXACT_DISTINCT_PAYLOADS_SQL),
    (L.top_k_longest_matches, S.TOP_K_LONGEST_MATCHES_SQL),
    (L.quarantine_malformed_lines, S.QUARANTINE_SQL),
    (L.malformed_line_summary, S.MALFORMED_SUMMARY_SQL),
    (L.dedupe_redelivered_lines, S.DEDUPE_SQL),
    (L.structured_lines, S.STRUCTURE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    got = rows_of_spark(job(spark, d))
    want = rows_of_duck(duck(d), sql)
    assert len(got) == len(want)
    assert got == want
