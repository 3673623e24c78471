WITH expanded AS (
  SELECT source_ip, CASE WHEN strpos(dest_ip, ':') > 0 THEN split_part(dest_ip, ':', 2) ELSE dest_ip END AS dest_port,
    to_timestamp(floor(epoch("timestamp") / 60) * 60 - 60 * k) AS window_start
  FROM netlogs, range(0, 5) t(k)
  WHERE upper(protocol) = 'TCP' AND "timestamp" IS NOT NULL
)
SELECT source_ip, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
  CAST(count(DISTINCT dest_port) AS BIGINT) AS distinct_ports, CAST(count(*) AS BIGINT) AS total_connections
FROM expanded GROUP BY source_ip, window_start
HAVING count(DISTINCT dest_port) > 20
