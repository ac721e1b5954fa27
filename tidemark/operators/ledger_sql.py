"""DuckDB statements of the ledger reports, beside their Spark operators."""

LATEST_OFFSETS_SQL = """
SELECT group_id, topic, "partition", run_id, batch_id, from_offset, until_offset
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY group_id, topic, "partition"
    ORDER BY run_id DESC, batch_id DESC, committed_at DESC NULLS LAST, until_offset DESC, from_offset DESC) AS rn
  FROM offset_commits)
WHERE rn = 1
"""

CONFIGURED_PARTITIONS_SQL = """
SELECT DISTINCT s.group_id, s.topic, p.generate_series::INTEGER AS "partition"
FROM subscriptions s JOIN topic_config c ON s.topic = c.topic,
     generate_series(0, c.partition_num - 1) p
WHERE s.ended_at IS NULL
"""

RESUME_POSITIONS_SQL = f"""
WITH parts AS ({CONFIGURED_PARTITIONS_SQL}), last AS ({LATEST_OFFSETS_SQL})
SELECT p.group_id, p.topic, p."partition", coalesce(l.until_offset, 0)::BIGINT AS next_offset
FROM parts p LEFT JOIN last l USING (group_id, topic, "partition")
"""

LEDGER_ROWS_SQL = """
SELECT group_id, run_id, batch_id, batch_time, topic, "partition", from_offset, until_offset, committed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY group_id, run_id, batch_id, topic, "partition"
    ORDER BY committed_at DESC NULLS LAST, until_offset DESC, from_offset DESC) AS rn
  FROM offset_commits)
WHERE rn = 1
"""

AUDIT_OFFSET_CONTINUITY_SQL = f"""
WITH r AS ({LEDGER_ROWS_SQL}),
l AS (SELECT *, lag(until_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY run_id, batch_id) AS prev_until FROM r)
SELECT group_id, topic, "partition", run_id, batch_id, prev_until, from_offset,
       CASE WHEN from_offset > prev_until THEN 'gap' ELSE 'overlap' END AS kind,
       abs(from_offset - prev_until) AS size
FROM l WHERE prev_until IS NOT NULL AND from_offset <> prev_until
"""

EXPORT_OFFSETS_SQL = f"""
SELECT group_id, topic, "partition",
  '{{"partition":' || "partition" || ',"topic":' || to_json(topic) || ',"untilOffset":' || until_offset
  || ',"fromOffset":' || from_offset || '}}' AS record
FROM ({LATEST_OFFSETS_SQL})
"""

LEDGER_SQL = {
    "latest_offsets": LATEST_OFFSETS_SQL,
    "resume_positions": RESUME_POSITIONS_SQL,
    "commit_ledger_upsert": LEDGER_ROWS_SQL,
    "audit_offset_continuity": AUDIT_OFFSET_CONTINUITY_SQL,
    "export_offsets": EXPORT_OFFSETS_SQL,
}
