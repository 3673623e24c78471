WITH classified AS (
  SELECT *,
    CASE WHEN is_sqli = 1 THEN 'SQLi' WHEN is_xss = 1 THEN 'XSS' WHEN is_traversal = 1 THEN 'PathTraversal'
         WHEN is_tool_scan = 1 THEN 'ToolScan' ELSE 'Unknown' END AS attack_type
  FROM (
    SELECT "timestamp", source_ip, dest_ip, protocol, action, threat_label, log_type, bytes_transferred, user_agent, request_path,
      CAST(regexp_matches(request_path, '(?i)''[\s+]*(or|and)[\s+]+''?[0-9]|union[\s+]+select|drop[\s+]+table|insert[\s+]+into|select[\s+]+\*|--(\s|$)|;\s*drop|xp_cmdshell|information_schema') AS INTEGER) AS is_sqli,
      CAST(regexp_matches(request_path, '(?i)<script|javascript:|on(load|error|click|mouseover)=|<img[^>]+src|alert\s*\(|document\.cookie|eval\s*\(') AS INTEGER) AS is_xss,
      CAST(contains(request_path, '../') OR contains(request_path, '..\') OR contains(request_path, '%2e%2e%2f') OR contains(request_path, '%252e') AS INTEGER) AS is_traversal,
      CAST(regexp_matches(user_agent, '(?i)sqlmap|nikto|nmap|masscan|dirbuster|gobuster|hydra|metasploit|burpsuite|acunetix') AS INTEGER) AS is_tool_scan
    FROM netlogs
  ) f
), reputation AS (
  SELECT source_ip, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
    CAST(count(*) AS BIGINT) AS events,
    CAST(count(*) FILTER (WHERE threat_label = 'malicious') AS BIGINT) AS malicious,
    CAST(count(*) FILTER (WHERE threat_label = 'suspicious') AS BIGINT) AS suspicious,
    CAST(count(*) FILTER (WHERE threat_label = 'benign') AS BIGINT) AS benign,
    CAST(count(*) FILTER (WHERE is_sqli = 1) AS BIGINT) AS sqli_hits,
    CAST(count(*) FILTER (WHERE is_xss = 1) AS BIGINT) AS xss_hits,
    CAST(count(*) FILTER (WHERE is_traversal = 1) AS BIGINT) AS traversal_hits,
    CAST(count(*) FILTER (WHERE is_tool_scan = 1) AS BIGINT) AS tool_hits,
    CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes
  FROM classified WHERE source_ip IS NOT NULL GROUP BY source_ip
), payloads AS (
  SELECT topic, "partition", "offset",
    CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS j
  FROM log_messages
), records AS (
  SELECT topic, "partition", "offset",
    CASE WHEN regexp_matches(CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN timezone('UTC', try_strptime(replace(CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END, 'T', ' '), '%Y-%m-%d %H:%M:%S')) END AS "timestamp",
    CASE WHEN json_type(j, '$.source_ip') = 'VARCHAR' THEN json_extract_string(j, '$.source_ip') END AS source_ip,
    CASE WHEN json_type(j, '$.dest_ip') = 'VARCHAR' THEN json_extract_string(j, '$.dest_ip') END AS dest_ip,
    CASE WHEN json_type(j, '$.protocol') = 'VARCHAR' THEN json_extract_string(j, '$.protocol') END AS protocol,
    CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN json_extract_string(j, '$.action') END AS action,
    CASE WHEN json_type(j, '$.threat_label') = 'VARCHAR' THEN json_extract_string(j, '$.threat_label') END AS threat_label,
    CASE WHEN json_type(j, '$.log_type') = 'VARCHAR' THEN json_extract_string(j, '$.log_type') END AS log_type,
    CASE WHEN json_type(j, '$.bytes_transferred') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.bytes_transferred') AS BIGINT) END AS bytes_transferred,
    CASE WHEN json_type(j, '$.user_agent') = 'VARCHAR' THEN json_extract_string(j, '$.user_agent') END AS user_agent,
    CASE WHEN json_type(j, '$.request_path') = 'VARCHAR' THEN json_extract_string(j, '$.request_path') END AS request_path
  FROM payloads
), rec_classified AS (
  SELECT *,
    CASE WHEN is_sqli = 1 THEN 'SQLi' WHEN is_xss = 1 THEN 'XSS' WHEN is_traversal = 1 THEN 'PathTraversal'
         WHEN is_tool_scan = 1 THEN 'ToolScan' ELSE 'Unknown' END AS attack_type
  FROM (
    SELECT *,
      CAST(regexp_matches(request_path, '(?i)''[\s+]*(or|and)[\s+]+''?[0-9]|union[\s+]+select|drop[\s+]+table|insert[\s+]+into|select[\s+]+\*|--(\s|$)|;\s*drop|xp_cmdshell|information_schema') AS INTEGER) AS is_sqli,
      CAST(regexp_matches(request_path, '(?i)<script|javascript:|on(load|error|click|mouseover)=|<img[^>]+src|alert\s*\(|document\.cookie|eval\s*\(') AS INTEGER) AS is_xss,
      CAST(contains(request_path, '../') OR contains(request_path, '..\') OR contains(request_path, '%2e%2e%2f') OR contains(request_path, '%252e') AS INTEGER) AS is_traversal,
      CAST(regexp_matches(user_agent, '(?i)sqlmap|nikto|nmap|masscan|dirbuster|gobuster|hydra|metasploit|burpsuite|acunetix') AS INTEGER) AS is_tool_scan
    FROM records
  ) f
), active AS (
  SELECT source_ip AS ip_source, max("timestamp") AS last_seen,
    CAST(least(100, sum(CASE attack_type WHEN 'SQLi' THEN 10 WHEN 'XSS' THEN 8 WHEN 'PathTraversal' THEN 6 WHEN 'ToolScan' THEN 3 ELSE 0 END)) AS FLOAT) AS threat_score,
    list_sort(list_distinct(list(attack_type))) AS attack_types
  FROM rec_classified
  WHERE attack_type <> 'Unknown' AND source_ip IS NOT NULL
    AND "timestamp" > TIMESTAMPTZ '2024-06-01 00:00:00+00' - INTERVAL 24 HOUR
    AND "timestamp" <= TIMESTAMPTZ '2024-06-01 00:00:00+00'
  GROUP BY source_ip
), requests AS (
  SELECT query_id, regexp_replace(ip, '^\s+|\s+$', '', 'g') AS ip FROM ip_queries
)
SELECT r.query_id, r.ip, p.events, 100.0::DOUBLE * (p.malicious * 2 + p.suspicious) / (p.events * 2) AS risk_score,
  p.first_seen, p.last_seen, a.threat_score, a.attack_types, a.last_seen AS last_attack_seen
FROM requests r
LEFT JOIN reputation p ON p.source_ip = r.ip
LEFT JOIN active a ON a.ip_source = r.ip
