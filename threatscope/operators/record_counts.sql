SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE upper(protocol) = 'TCP') AS BIGINT) AS tcp_rows
FROM netlogs
