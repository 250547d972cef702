WITH events AS (SELECT DISTINCT * FROM run_events),
last AS (SELECT run_id, max(event_seq) AS last_seq FROM events GROUP BY run_id)
SELECT e.run_id, e.source_hash, e.source_path,
  (SELECT min(s.event_at) FROM events s WHERE s.run_id = e.run_id AND s.event_seq = 1) AS started_at,
  CASE WHEN e.event_seq > 1 THEN e.event_at END AS completed_at,
  e.status, e.raw_rows, e.clean_rows, e.rejected_rows, e.duplicate_rows, e.error_message
FROM events e JOIN last l ON e.run_id = l.run_id AND e.event_seq = l.last_seq
