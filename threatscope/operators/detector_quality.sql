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
)
, placed AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS five, time_bucket(INTERVAL 1 MINUTE, "timestamp") AS minute,
    time_bucket(INTERVAL 10 SECOND, "timestamp") AS slot,
    CASE WHEN strpos(dest_ip, ':') > 0 THEN split_part(dest_ip, ':', 2) ELSE dest_ip END AS port
  FROM classified
), scans AS (
  SELECT source_ip, five FROM placed WHERE upper(protocol) = 'TCP' AND five IS NOT NULL GROUP BY ALL HAVING count(DISTINCT port) > 20
), brute AS (
  SELECT source_ip, minute FROM placed WHERE action = 'blocked' GROUP BY ALL HAVING count(*) >= 5
), volume AS (
  SELECT source_ip, slot FROM placed GROUP BY ALL HAVING sum(bytes_transferred) > 10000000
), judged AS (
  SELECT threat_label <> 'benign' AS threat, coalesce(is_sqli, 0) = 1 AS f1, coalesce(is_xss, 0) = 1 AS f2,
    coalesce(is_traversal, 0) = 1 AS f3, coalesce(is_tool_scan, 0) = 1 AS f4,
    coalesce(upper(protocol) = 'TCP', false) AND EXISTS (SELECT 1 FROM scans s WHERE s.source_ip IS NOT DISTINCT FROM p.source_ip AND s.five = p.five) AS f5,
    coalesce(action = 'blocked', false) AND EXISTS (SELECT 1 FROM brute b WHERE b.source_ip = p.source_ip AND b.minute = p.minute) AS f6,
    bytes_transferred IS NOT NULL AND EXISTS (SELECT 1 FROM volume v WHERE v.source_ip = p.source_ip AND v.slot = p.slot) AS f7
  FROM placed p WHERE threat_label IN ('benign', 'suspicious', 'malicious')
), hits AS (
  SELECT threat, unnest(['SQLi', 'XSS', 'PathTraversal', 'ToolScan', 'port_scan', 'brute_force', 'abnormal_volume', 'any']) AS detector,
    unnest([f1, f2, f3, f4, f5, f6, f7, f1 OR f2 OR f3 OR f4 OR f5 OR f6 OR f7]) AS hit
  FROM judged
)
SELECT detector, count(*) FILTER (WHERE hit) AS flagged_rows, count(*) FILTER (WHERE hit AND threat) AS flagged_threats,
  count(*) FILTER (WHERE hit AND threat) / nullif(count(*) FILTER (WHERE hit), 0) AS precision,
  count(*) FILTER (WHERE hit AND threat) / nullif(count(*) FILTER (WHERE threat), 0) AS recall
FROM hits GROUP BY detector
