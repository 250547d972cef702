SELECT source_hash,
  arg_min(archived_path, (seen_at, archived_path)) AS archived_path,
  arg_min(file_bytes, (seen_at, archived_path)) AS file_bytes,
  min(seen_at) AS first_seen_at,
  max(seen_at) AS last_processed_at
FROM version_arrivals GROUP BY source_hash
