WITH activity AS (
  SELECT source_ip,
    to_timestamp(floor(epoch("timestamp") / 300) * 300) AS window_start,
    to_timestamp(floor(epoch("timestamp") / 300) * 300 + 300) AS window_end,
    CAST(count(DISTINCT CASE WHEN strpos(dest_ip, ':') > 0 THEN split_part(dest_ip, ':', 2) ELSE dest_ip END) AS BIGINT) AS distinct_ports,
    CAST(count(*) AS BIGINT) AS total_connections
  FROM netlogs
  WHERE upper(protocol) = 'TCP' AND "timestamp" IS NOT NULL
  GROUP BY ALL
)
SELECT * FROM activity
