SELECT source_ip, to_timestamp(floor(epoch("timestamp") / 10) * 10) AS window_start,
  to_timestamp(floor(epoch("timestamp") / 10) * 10 + 10) AS window_end, CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes
FROM netlogs
WHERE "timestamp" IS NOT NULL AND source_ip IS NOT NULL AND bytes_transferred IS NOT NULL
GROUP BY ALL HAVING sum(bytes_transferred) > 10000000
