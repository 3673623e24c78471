SELECT "timestamp", source_ip, dest_ip, protocol, action, threat_label, log_type, bytes_transferred, user_agent, request_path,
  CAST(contains(request_path, '../') OR contains(request_path, '..\') OR contains(request_path, '%2e%2e%2f') OR contains(request_path, '%252e') AS INTEGER) AS is_traversal
FROM netlogs
