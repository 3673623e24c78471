SELECT source_ip, CAST(count(*) AS BIGINT) AS threat_count
FROM netlogs WHERE threat_label IN ('suspicious', 'malicious')
GROUP BY source_ip
ORDER BY threat_count DESC, source_ip ASC NULLS FIRST
LIMIT 10
