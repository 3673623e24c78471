SELECT source_ip, to_timestamp(floor(epoch("timestamp") / 60) * 60) AS window_start,
  to_timestamp(floor(epoch("timestamp") / 60) * 60 + 60) AS window_end, CAST(count(*) AS BIGINT) AS attempts
FROM netlogs
WHERE action = 'blocked' AND "timestamp" IS NOT NULL AND source_ip IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
