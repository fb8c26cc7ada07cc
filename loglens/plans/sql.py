"""DuckDB SQL stating what the line reports return, over views named after the
tables.  Tests run these next to the Spark jobs and compare the results."""

# Distinct lines parsed: tokens, time of day in ms, level (token 3) and payload.
PARSED_LINES_SQL = r"""
WITH d AS (
  SELECT DISTINCT ON (line_id) line_id, file_id, byte_offset, line, shipped_at FROM log_lines
), s AS (
  SELECT *, string_split(rtrim(line, ' '), ' ') AS tokens FROM d
), p AS (
  SELECT line_id, file_id, byte_offset, line, shipped_at, tokens,
    CASE WHEN regexp_full_match(tokens[1], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}')
      THEN CAST(substr(tokens[1], 1, 2) AS INTEGER) * 3600000 + CAST(substr(tokens[1], 4, 2) AS INTEGER) * 60000
         + CAST(substr(tokens[1], 7, 2) AS INTEGER) * 1000 + CAST(substr(tokens[1], 10, 3) AS INTEGER) END AS time_ms,
    CASE WHEN len(tokens) >= 3 THEN tokens[3] END AS level,
    tokens[len(tokens)] AS payload,
    regexp_matches(tokens[len(tokens)], '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS hit
  FROM s
)
"""


def fmt_sql(ms: str) -> str:
    """SQL for a time-of-day label of an integer ms expression."""
    return (
        f"CASE WHEN ({ms}) % 60000 = 0 THEN printf('%02d:%02d', ({ms}) // 3600000, (({ms}) // 60000) % 60) "
        f"WHEN ({ms}) % 1000 = 0 THEN printf('%02d:%02d:%02d', ({ms}) // 3600000, (({ms}) // 60000) % 60, (({ms}) // 1000) % 60) "
        f"ELSE printf('%02d:%02d:%02d.%03d', ({ms}) // 3600000, (({ms}) // 60000) % 60, (({ms}) // 1000) % 60, ({ms}) % 1000) END"
    )


def label_sql(start: str, width: int = 300000) -> str:
    return f"{fmt_sql(start)} || ' - ' || {fmt_sql(f'((({start}) + {width}) % 86400000)')}"


# Shipped window 11:04:23.777 .. 15:48:08.258 and interval origin, in ms.
S_MS, E_MS, W_MS = 39863777, 56888258, 300000

SHIFTED_START_SQL = (
    f"((({S_MS} + CASE WHEN CAST(trunc((time_ms - {S_MS}) / {W_MS}) AS BIGINT) = 0 THEN 0 "
    f"ELSE CAST(trunc((time_ms - {S_MS}) / {W_MS}) AS BIGINT) - 1 END * {W_MS}) % 86400000) + 86400000) % 86400000"
)
ALIGNED_START_SQL = f"(((time_ms - ((((time_ms - {S_MS}) % {W_MS}) + {W_MS}) % {W_MS})) % 86400000) + 86400000) % 86400000"

PARSE_LOGS_SQL = PARSED_LINES_SQL + "SELECT line_id, tokens, time_ms, level, payload FROM p"

LEVEL_TOKENS_SQL = (
    PARSED_LINES_SQL
    + """, u AS (SELECT line_id, unnest(tokens) AS level, unnest(range(1, len(tokens) + 1)) AS position FROM p)
SELECT line_id, CAST(position AS INTEGER) AS position, level FROM u WHERE level IN ('WARN', 'DEBUG', 'INFO', 'ERROR')"""
)

WITH_INTERVAL_SQL = (
    PARSED_LINES_SQL
    + f""", q AS (SELECT line_id, time_ms, CAST({ALIGNED_START_SQL} AS INTEGER) AS a, CAST({SHIFTED_START_SQL} AS INTEGER) AS b
  FROM p WHERE time_ms IS NOT NULL)
SELECT line_id, time_ms, a AS aligned_start_ms, {label_sql('a')} AS aligned_label,
  b AS shifted_start_ms, {label_sql('b')} AS shifted_label FROM q"""
)

FILTER_PATTERN_SQL = PARSED_LINES_SQL + "SELECT line_id, level, payload FROM p WHERE hit"
FILTER_LEVEL_SQL = PARSED_LINES_SQL + "SELECT line_id, payload FROM p WHERE level = 'ERROR'"
FILTER_WINDOW_SQL = PARSED_LINES_SQL + f"SELECT line_id, time_ms FROM p WHERE time_ms > {S_MS} AND time_ms < {E_MS}"

LEVEL_DISTRIBUTION_SQL = (
    PARSED_LINES_SQL
    + f"""SELECT level, CAST(count(*) FILTER (WHERE hit AND time_ms > {S_MS} AND time_ms < {E_MS}) AS BIGINT) AS n
FROM p WHERE time_ms IS NOT NULL AND level IS NOT NULL GROUP BY level"""
)

ERRORS_PER_INTERVAL_SQL = (
    PARSED_LINES_SQL
    + f""", q AS (SELECT {SHIFTED_START_SQL} AS b FROM p WHERE level = 'ERROR' AND hit AND time_ms IS NOT NULL)
SELECT {label_sql('b')} AS interval_label, CAST(count(*) AS BIGINT) AS n FROM q GROUP BY b"""
)

ERROR_INTERVALS_IN_WINDOW_SQL = (
    PARSED_LINES_SQL
    + f""", q AS (SELECT {SHIFTED_START_SQL} AS b FROM p
  WHERE level = 'ERROR' AND hit AND time_ms > {S_MS} AND time_ms < {E_MS})
SELECT {label_sql('b')} AS interval_label, CAST(count(*) AS BIGINT) AS n FROM q GROUP BY b"""
)

LEVEL_TOKEN_COUNTS_SQL = (
    PARSED_LINES_SQL
    + """, u AS (SELECT unnest(tokens) AS level FROM p)
SELECT level, CAST(count(*) AS BIGINT) AS n FROM u WHERE level IN ('WARN', 'DEBUG', 'INFO', 'ERROR') GROUP BY level"""
)

ORDER_REPORT_SQL = (
    PARSED_LINES_SQL
    + """, u AS (SELECT unnest(tokens) AS level FROM p), c AS (
  SELECT level, CAST(count(*) AS BIGINT) AS n FROM u WHERE level IN ('WARN', 'DEBUG', 'INFO', 'ERROR') GROUP BY level)
SELECT CAST(row_number() OVER (ORDER BY strlen(level), level) AS BIGINT) AS position, level, n FROM c"""
)

MAX_PAYLOAD_LENGTH_SQL = (
    PARSED_LINES_SQL
    + "SELECT level, CAST(max(length(payload)) AS BIGINT) AS max_len FROM p WHERE hit AND level IS NOT NULL GROUP BY level"
)

LEVEL_DISTRIBUTION_BY_INTERVAL_SQL = (
    PARSED_LINES_SQL
    + f""", q AS (SELECT {ALIGNED_START_SQL} AS a, level FROM p
  WHERE hit AND level IS NOT NULL AND time_ms > {S_MS} AND time_ms < {E_MS})
SELECT {label_sql('a')} AS interval_label, level, CAST(count(*) AS BIGINT) AS n FROM q GROUP BY a, level"""
)

RANK_ERROR_INTERVALS_SQL = (
    PARSED_LINES_SQL
    + f""", q AS (SELECT {ALIGNED_START_SQL} AS a FROM p WHERE level = 'ERROR' AND hit AND time_ms IS NOT NULL),
c AS (SELECT a, count(*) AS n FROM q GROUP BY a)
SELECT CAST(row_number() OVER (ORDER BY n DESC, a) AS BIGINT) AS rank, {label_sql('a')} AS interval_label,
  CAST(n AS BIGINT) AS n FROM c"""
)

TOP_K_ERROR_INTERVALS_SQL = f"SELECT * FROM ({RANK_ERROR_INTERVALS_SQL}) WHERE rank <= 10"

LEVEL_LINE_COUNTS_SQL = (
    PARSED_LINES_SQL + "SELECT level, CAST(count(*) AS BIGINT) AS n FROM p WHERE level IS NOT NULL GROUP BY level"
)

LONGEST_MATCH_BY_LEVEL_SQL = (
    PARSED_LINES_SQL
    + """, q AS (SELECT level, length(payload) AS payload_len,
  list_max(list_transform(regexp_extract_all(payload, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0), lambda x: length(x))) AS match_len
  FROM p WHERE hit AND level IS NOT NULL)
SELECT level, CAST(max(match_len) AS BIGINT) AS match_len,
  CAST(max(payload_len) FILTER (WHERE match_len = (SELECT max(match_len) FROM q q2 WHERE q2.level = q.level)) AS BIGINT) AS payload_len
FROM q GROUP BY level"""
)

MATCH_RATE_BY_LEVEL_SQL = (
    PARSED_LINES_SQL
    + """SELECT level, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS matching
FROM p WHERE level IS NOT NULL GROUP BY level"""
)

NONSTANDARD_LEVEL_VALUES_SQL = (
    PARSED_LINES_SQL
    + """SELECT level, CAST(count(*) AS BIGINT) AS n FROM p
WHERE level IS NOT NULL AND level NOT IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR') GROUP BY level"""
)

EXACT_DISTINCT_PAYLOADS_SQL = (
    PARSED_LINES_SQL
    + "SELECT level, CAST(count(DISTINCT payload) AS BIGINT) AS n FROM p WHERE level IS NOT NULL GROUP BY level"
)

TOP_K_LONGEST_MATCHES_SQL = (
    PARSED_LINES_SQL
    + """, q AS (SELECT line_id, level, length(payload) AS payload_len,
  list_max(list_transform(regexp_extract_all(payload, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', 0), lambda x: length(x))) AS match_len
  FROM p WHERE hit), r AS (
  SELECT CAST(row_number() OVER (ORDER BY match_len DESC, payload_len DESC, line_id) AS BIGINT) AS rank,
    line_id, level, CAST(match_len AS BIGINT) AS match_len, CAST(payload_len AS BIGINT) AS payload_len FROM q)
SELECT * FROM r WHERE rank <= 20"""
)

QUARANTINE_SQL = (
    PARSED_LINES_SQL
    + """, q AS (SELECT line_id, file_id, line,
  CASE WHEN rtrim(line, ' ') = '' THEN 'blank' WHEN time_ms IS NULL THEN 'bad_time' WHEN level IS NULL THEN 'no_level' END AS reason
  FROM p)
SELECT * FROM q WHERE reason IS NOT NULL"""
)

MALFORMED_SUMMARY_SQL = (
    f"SELECT file_id, reason, CAST(count(*) AS BIGINT) AS n FROM ({QUARANTINE_SQL}) GROUP BY file_id, reason"
)

STRUCTURE_SQL = (
    PARSED_LINES_SQL
    + """SELECT line_id, file_id, byte_offset, time_ms, level, payload, tokens,
  (time_ms IS NULL OR level IS NULL) AS malformed FROM p"""
)

DEDUPE_SQL = """SELECT line_id, any_value(file_id) AS file_id, any_value(byte_offset) AS byte_offset,
  any_value(line) AS line, any_value(shipped_at) AS shipped_at, CAST(count(*) AS BIGINT) AS copies
FROM log_lines GROUP BY line_id"""

UTF16_LENGTH_BY_LEVEL_SQL = (
    PARSED_LINES_SQL
    + """SELECT level, CAST(max(length(payload) + length(regexp_replace(payload, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))) AS BIGINT) AS max_len_utf16
FROM p WHERE hit AND level IS NOT NULL GROUP BY level"""
)

LEVEL_PER_HOST_SQL = (
    PARSED_LINES_SQL
    + """SELECT f.host_id, p.level, CAST(count(*) AS BIGINT) AS n FROM p JOIN log_files f USING (file_id)
WHERE p.level IS NOT NULL GROUP BY f.host_id, p.level"""
)

LEVEL_PER_CLUSTER_SQL = (
    PARSED_LINES_SQL
    + """SELECT h.cluster, p.level, CAST(count(*) AS BIGINT) AS n FROM p JOIN log_files f USING (file_id)
JOIN hosts h ON h.host_id = f.host_id WHERE p.level IS NOT NULL GROUP BY h.cluster, p.level"""
)

LEVEL_PER_FILE_SQL = (
    PARSED_LINES_SQL
    + f"""SELECT file_id, level, CAST(count(*) FILTER (WHERE hit AND time_ms > {S_MS} AND time_ms < {E_MS}) AS BIGINT) AS n
FROM p WHERE time_ms IS NOT NULL AND level IS NOT NULL GROUP BY file_id, level"""
)

HOST_LEADERBOARD_SQL = (
    PARSED_LINES_SQL
    + """, c AS (SELECT f.host_id, count(*) AS n FROM p JOIN log_files f USING (file_id)
  WHERE p.level = 'ERROR' AND p.hit GROUP BY f.host_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, host_id) AS BIGINT) AS rank, host_id, CAST(n AS BIGINT) AS n FROM c"""
)

INPUT_TIME_RANGE_SQL = (
    PARSED_LINES_SQL
    + """, t AS (SELECT file_id, arg_min(time_ms, byte_offset) AS first_ms, arg_max(time_ms, byte_offset) AS last_ms
  FROM p WHERE time_ms IS NOT NULL GROUP BY file_id),
c AS (SELECT file_id, count(*) AS lines FROM p GROUP BY file_id)
SELECT file_id, first_ms, last_ms, CAST(lines AS BIGINT) AS lines FROM t JOIN c USING (file_id)"""
)

ERROR_INTERVALS_FROM_FIRST_SQL = (
    PARSED_LINES_SQL
    + f""", t AS (SELECT file_id, arg_min(time_ms, byte_offset) AS s FROM p WHERE time_ms IS NOT NULL GROUP BY file_id),
q AS (SELECT p.file_id, ((((t.s + CASE WHEN CAST(trunc((time_ms - t.s) / {W_MS}) AS BIGINT) = 0 THEN 0
    ELSE CAST(trunc((time_ms - t.s) / {W_MS}) AS BIGINT) - 1 END * {W_MS}) % 86400000) + 86400000) % 86400000) AS b
  FROM p JOIN t USING (file_id) WHERE p.level = 'ERROR' AND p.hit AND p.time_ms IS NOT NULL)
SELECT file_id, {label_sql('b')} AS interval_label, CAST(count(*) AS BIGINT) AS n FROM q GROUP BY file_id, b"""
)

SHIPPED_LINE_GAPS_SQL = (
    """WITH d AS (SELECT DISTINCT ON (line_id) line_id, file_id, byte_offset, line FROM log_lines),
o AS (SELECT file_id, byte_offset, byte_offset + strlen(line) + 1 AS e,
  lead(byte_offset) OVER (PARTITION BY file_id ORDER BY byte_offset, line_id) AS nxt FROM d)
SELECT file_id, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE nxt IS NOT NULL AND nxt <> e) AS BIGINT) AS gaps,
  CAST(coalesce(sum(nxt - e) FILTER (WHERE nxt IS NOT NULL AND nxt <> e), 0) AS BIGINT) AS missing_bytes,
  min(byte_offset) AS first_offset FROM o GROUP BY file_id"""
)

# Dated lines: the file's date plus one day per rollover seen so far in byte order.
DATED_LINES_SQL = (
    PARSED_LINES_SQL
    + """, t AS (SELECT p.*, lag(time_ms) OVER (PARTITION BY file_id ORDER BY byte_offset, line_id) AS prev
  FROM p WHERE time_ms IS NOT NULL),
k AS (SELECT t.*, sum(CASE WHEN prev - time_ms > 43200000 THEN 1 ELSE 0 END)
  OVER (PARTITION BY file_id ORDER BY byte_offset, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM t),
dl AS (SELECT k.*, CAST(f.log_date AS TIMESTAMP) + to_milliseconds(k.k * 86400000 + k.time_ms) AS event_ts
  FROM k JOIN log_files f USING (file_id) WHERE f.log_date IS NOT NULL)
"""
)

MIDNIGHT_ROLLOVER_SQL = DATED_LINES_SQL + "SELECT line_id, file_id, event_ts FROM dl"

LATE_SHIPPED_SQL = (
    DATED_LINES_SQL
    + """SELECT line_id, file_id, event_ts, shipped_at, CAST(date_diff('microsecond', event_ts, shipped_at) AS BIGINT) AS delay_us
FROM dl WHERE shipped_at > event_ts + INTERVAL 1 HOUR"""
)

DATED_LEVEL_COUNTS_SQL = (
    DATED_LINES_SQL
    + "SELECT CAST(event_ts AS DATE) AS day, level, CAST(count(*) AS BIGINT) AS n FROM dl WHERE level IS NOT NULL GROUP BY 1, 2"
)

DATED_ERROR_INTERVALS_SQL = (
    DATED_LINES_SQL
    + f"""SELECT event_ts - to_milliseconds((((time_ms - {S_MS}) % {W_MS}) + {W_MS}) % {W_MS}) AS interval_start,
  CAST(count(*) AS BIGINT) AS n FROM dl WHERE level = 'ERROR' AND hit GROUP BY 1"""
)

ALL_REPORTS_SQL = (
    f"SELECT 'mode1' AS report, level AS key, n AS value FROM ({LEVEL_DISTRIBUTION_SQL}) "
    f"UNION ALL SELECT 'mode2', interval_label, n FROM ({ERRORS_PER_INTERVAL_SQL}) "
    f"UNION ALL SELECT 'mode3', level, n FROM ({LEVEL_TOKEN_COUNTS_SQL}) "
    f"UNION ALL SELECT 'mode4', level, max_len FROM ({MAX_PAYLOAD_LENGTH_SQL})"
)

STREAM_ERROR_INTERVALS_SQL = f"SELECT interval_label, n FROM ({RANK_ERROR_INTERVALS_SQL})"

STREAM_FILE_PROGRESS_SQL = """WITH d AS (SELECT DISTINCT ON (line_id) * FROM log_lines)
SELECT file_id, CAST(count(*) AS BIGINT) AS lines, max(byte_offset) AS last_offset, max(shipped_at) AS last_shipped_at
FROM d GROUP BY file_id"""

STREAM_DEDUPE_SQL = "SELECT DISTINCT ON (line_id) line_id, file_id, byte_offset, line, shipped_at FROM log_lines"

LEVEL_PER_ROLE_SQL = (
    PARSED_LINES_SQL
    + """SELECT h.role, p.level, CAST(count(*) AS BIGINT) AS n FROM p JOIN log_files f USING (file_id)
JOIN hosts h ON h.host_id = f.host_id WHERE p.level IS NOT NULL GROUP BY h.role, p.level"""
)

LINES_AFTER_DECOMMISSION_SQL = (
    DATED_LINES_SQL
    + """SELECT h.host_id, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE dl.event_ts > h.decommissioned_at) AS BIGINT) AS after, max(dl.event_ts) AS last_event_ts
FROM dl JOIN log_files f USING (file_id) JOIN hosts h ON h.host_id = f.host_id
WHERE h.decommissioned_at IS NOT NULL GROUP BY h.host_id"""
)

DATED_LEVEL_DISTRIBUTION_SQL = (
    DATED_LINES_SQL
    + f"""SELECT CAST(event_ts AS DATE) AS day, level,
  CAST(count(*) FILTER (WHERE hit AND time_ms > {S_MS} AND time_ms < {E_MS}) AS BIGINT) AS n
FROM dl WHERE level IS NOT NULL GROUP BY 1, 2"""
)

ERROR_BURSTS_SQL = (
    PARSED_LINES_SQL
    + """, o AS (SELECT file_id, byte_offset, coalesce(level = 'ERROR', false) AS e,
  sum(CASE WHEN coalesce(level = 'ERROR', false) THEN 0 ELSE 1 END)
    OVER (PARTITION BY file_id ORDER BY byte_offset, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM p)
SELECT file_id, min(byte_offset) AS start_offset, max(byte_offset) AS end_offset, CAST(count(*) AS BIGINT) AS lines
FROM o WHERE e GROUP BY file_id, grp HAVING count(*) >= 2"""
)

HOST_SILENCE_GAPS_SQL = (
    DATED_LINES_SQL
    + """, h AS (SELECT f.host_id, dl.event_ts, lead(dl.event_ts) OVER (PARTITION BY f.host_id ORDER BY dl.event_ts) AS nxt
  FROM dl JOIN log_files f USING (file_id))
SELECT host_id, event_ts AS gap_start, nxt AS gap_end, CAST(date_diff('millisecond', event_ts, nxt) AS BIGINT) AS gap_ms
FROM h WHERE nxt IS NOT NULL AND date_diff('millisecond', event_ts, nxt) > 3600000"""
)
