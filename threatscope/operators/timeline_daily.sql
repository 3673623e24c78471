WITH daily AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AS bucket, threat_label, CAST(count(*) AS BIGINT) AS event_count
  FROM netlogs GROUP BY ALL
)
SELECT * FROM daily
