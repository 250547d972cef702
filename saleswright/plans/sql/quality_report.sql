WITH results AS (SELECT DISTINCT * FROM check_results)
SELECT run_id, min(checked_at) AS checked_at_utc,
  list({'name': check_name, 'severity': severity, 'value': observed_value, 'threshold': threshold, 'passed': passed}
       ORDER BY check_name) AS checks
FROM (SELECT DISTINCT run_id, check_name, severity, observed_value, threshold, passed, checked_at FROM results)
GROUP BY run_id
