WITH hourly AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS bucket, threat_label, CAST(count(*) AS BIGINT) AS event_count
  FROM netlogs GROUP BY ALL
)
SELECT * FROM hourly
