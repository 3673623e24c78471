SELECT request_path, threat_label, CAST(count(*) AS BIGINT) AS count
FROM netlogs WHERE CAST(regexp_matches(request_path, '(?i)''[\s+]*(or|and)[\s+]+''?[0-9]|union[\s+]+select|drop[\s+]+table|insert[\s+]+into|select[\s+]+\*|--(\s|$)|;\s*drop|xp_cmdshell|information_schema') AS INTEGER) = 1
GROUP BY request_path, threat_label
ORDER BY count DESC, request_path ASC NULLS FIRST, threat_label ASC NULLS FIRST
LIMIT 20
