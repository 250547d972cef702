SELECT count(*) AS failures FROM (
  SELECT DISTINCT run_id, check_name FROM check_results WHERE severity = 'CRITICAL' AND NOT passed)
