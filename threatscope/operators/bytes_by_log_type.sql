WITH totals AS (
  SELECT log_type, CAST(count(*) AS BIGINT) AS occurrence_count,
    CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes_transferred,
    count(bytes_transferred) AS byte_rows
  FROM netlogs GROUP BY log_type
)
SELECT log_type, occurrence_count,
  CASE WHEN byte_rows > 0 THEN CAST(sign(total_bytes_transferred) * sign(byte_rows) * ((200 * abs(CAST(total_bytes_transferred AS HUGEINT)) + abs(byte_rows)) // (2 * abs(CAST(byte_rows AS HUGEINT)))) AS DOUBLE) / 100.0::DOUBLE END AS avg_bytes_transferred,
  total_bytes_transferred
FROM totals
