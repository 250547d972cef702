WITH starts AS (SELECT run_id, min(event_at) AS started_at FROM run_events WHERE event_seq = 1 GROUP BY run_id),
results AS (SELECT DISTINCT run_id, check_name, observed_value, threshold, passed FROM check_results)
SELECT r.run_id, s.started_at, r.check_name, r.observed_value, r.threshold, r.passed
FROM results r JOIN starts s ON r.run_id = s.run_id
ORDER BY s.started_at DESC, r.check_name
