SELECT "timestamp", source_ip, dest_ip, protocol, action, threat_label, log_type, bytes_transferred, user_agent, request_path FROM netlogs
WHERE "timestamp" >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-05-01 00:00:00+00'
