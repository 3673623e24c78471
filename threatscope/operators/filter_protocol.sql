SELECT "timestamp", source_ip, dest_ip, protocol, action, threat_label, log_type, bytes_transferred, user_agent, request_path FROM netlogs WHERE upper(protocol) = 'TCP'
