SELECT "timestamp", source_ip, dest_ip, protocol, action, threat_label, log_type, bytes_transferred, user_agent, request_path,
  CASE WHEN strpos(dest_ip, ':') > 0 THEN split_part(dest_ip, ':', 2) ELSE dest_ip END AS dest_port
FROM netlogs
