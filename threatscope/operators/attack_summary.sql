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
SELECT attack_type, threat_label, CAST(count(*) AS BIGINT) AS occurrences,
  avg(bytes_transferred) AS avg_bytes, CAST(sum(bytes_transferred) AS BIGINT) AS total_bytes
FROM classified WHERE attack_type <> 'Unknown'
GROUP BY attack_type, threat_label
