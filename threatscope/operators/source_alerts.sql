WITH activity AS (
  SELECT source_ip,
    to_timestamp(floor(epoch("timestamp") / 300) * 300) AS window_start,
    to_timestamp(floor(epoch("timestamp") / 300) * 300 + 300) AS window_end,
    CAST(count(DISTINCT CASE WHEN strpos(dest_ip, ':') > 0 THEN split_part(dest_ip, ':', 2) ELSE dest_ip END) AS BIGINT) AS distinct_ports,
    CAST(count(*) AS BIGINT) AS total_connections
  FROM netlogs
  WHERE upper(protocol) = 'TCP' AND "timestamp" IS NOT NULL
  GROUP BY ALL
), classified AS (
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
), parts AS (
  SELECT source_ip, 1 AS ps, 0 AS bf, 0 AS vol, 0 AS atk FROM activity WHERE distinct_ports > 20
  UNION ALL
  SELECT source_ip, 0, 1, 0, 0 FROM (
    SELECT source_ip, floor(epoch("timestamp") / 60) AS w FROM netlogs
    WHERE action = 'blocked' AND "timestamp" IS NOT NULL AND source_ip IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 5) b
  UNION ALL
  SELECT source_ip, 0, 0, 1, 0 FROM (
    SELECT source_ip, floor(epoch("timestamp") / 10) AS w FROM netlogs
    WHERE "timestamp" IS NOT NULL AND source_ip IS NOT NULL AND bytes_transferred IS NOT NULL
    GROUP BY ALL HAVING sum(bytes_transferred) > 10000000) v
  UNION ALL
  SELECT source_ip, 0, 0, 0, 1 FROM classified WHERE attack_type <> 'Unknown'
)
SELECT source_ip, CAST(sum(ps) AS BIGINT) AS port_scan_windows, CAST(sum(bf) AS BIGINT) AS brute_force_windows,
  CAST(sum(vol) AS BIGINT) AS volume_windows, CAST(sum(atk) AS BIGINT) AS attack_rows
FROM parts WHERE source_ip IS NOT NULL GROUP BY source_ip
