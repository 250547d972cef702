SELECT file_path, sha256(content) AS sha256, substr(sha256(content), 1, 12) AS version,
  CAST(octet_length(content) AS BIGINT) AS bytes FROM landing_files
