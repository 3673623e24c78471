SELECT "timestamp", source_ip, dest_ip, protocol, action, threat_label, log_type, bytes_transferred, user_agent, request_path,
  CAST(regexp_matches(request_path, '(?i)''[\s+]*(or|and)[\s+]+''?[0-9]|union[\s+]+select|drop[\s+]+table|insert[\s+]+into|select[\s+]+\*|--(\s|$)|;\s*drop|xp_cmdshell|information_schema') AS INTEGER) AS is_sqli
FROM netlogs
