SELECT CAST(count(*) AS BIGINT) AS total_records, CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT log_type FROM netlogs) g) AS log_type_groups
FROM netlogs
