SELECT DISTINCT log_type FROM netlogs
