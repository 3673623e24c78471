SELECT "timestamp", source_ip, dest_ip, protocol, action, threat_label, log_type, bytes_transferred, user_agent, request_path,
  CAST(regexp_matches(user_agent, '(?i)sqlmap|nikto|nmap|masscan|dirbuster|gobuster|hydra|metasploit|burpsuite|acunetix') AS INTEGER) AS is_tool_scan
FROM netlogs
