SELECT "timestamp", source_ip, dest_ip, protocol, action, threat_label, log_type, bytes_transferred, user_agent, request_path,
  CAST(regexp_matches(request_path, '(?i)<script|javascript:|on(load|error|click|mouseover)=|<img[^>]+src|alert\s*\(|document\.cookie|eval\s*\(') AS INTEGER) AS is_xss
FROM netlogs
