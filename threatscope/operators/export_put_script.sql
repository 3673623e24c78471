WITH hourly AS (
  SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS bucket, threat_label, CAST(count(*) AS BIGINT) AS event_count
  FROM netlogs GROUP BY ALL
), cells AS (
  SELECT row_key, 'cf' AS family, qualifier, value FROM (
    SELECT coalesce(strftime(timezone('UTC', bucket), '%Y-%m-%d %H:%M:%S'), 'None') || '|' || coalesce(threat_label, 'None') AS row_key,
      coalesce(strftime(timezone('UTC', bucket), '%Y-%m-%d %H:%M:%S'), 'None') AS heure, coalesce(threat_label, 'None') AS lbl, CAST(event_count AS VARCHAR) AS cnt
    FROM hourly WHERE bucket IS NOT NULL
  ) h,
  LATERAL (VALUES ('heure', heure), ('threat_label', lbl), ('event_count', cnt)) v(qualifier, value)
)
SELECT 'put ''threat_timeline'', ''' || replace(replace(row_key, '\', '\\'), '''', '\''') || ''', ''' || replace(replace(family, '\', '\\'), '''', '\''') || ':' || replace(replace(qualifier, '\', '\\'), '''', '\''') || ''', ''' || replace(replace(value, '\', '\\'), '''', '\''') || '''' AS line
FROM cells
WHERE NOT regexp_matches(row_key || qualifier || value, '[\r\n]')
