SELECT threat_label, CAST(count(*) AS BIGINT) AS count, avg(bytes_transferred) AS avg_bytes,
  min(bytes_transferred) AS min_bytes, max(bytes_transferred) AS max_bytes,
  CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes, stddev_samp(bytes_transferred) AS stddev_bytes
FROM netlogs GROUP BY threat_label
