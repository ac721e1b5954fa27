"""DuckDB statements of log reports, beside their Spark operators."""

DUPLICATE_LOG_ROWS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM log_records
GROUP BY topic, "partition", "offset"
HAVING count(*) >= 2
"""

LOG_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
l AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" AS after_offset, nxt AS next_offset, nxt - "offset" - 1 AS missing
FROM l WHERE nxt > "offset" + 1
"""

RECORDS_SQL = {
    "duplicate_log_rows": DUPLICATE_LOG_ROWS_SQL,
    "log_offset_gaps": LOG_OFFSET_GAPS_SQL,
}
