WITH results AS (SELECT DISTINCT run_id, check_name, severity, observed_value, threshold, passed, checked_at FROM check_results)
SELECT run_id,
  list({'name': check_name, 'severity': severity, 'value': observed_value, 'threshold': threshold, 'passed': passed}
       ORDER BY check_name) FILTER (WHERE NOT passed) AS alerts,
  min(checked_at) AS at
FROM results GROUP BY run_id
HAVING count(*) FILTER (WHERE NOT passed) > 0
