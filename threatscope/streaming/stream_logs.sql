WITH payloads AS (
  SELECT topic, "partition", "offset",
    CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS j
  FROM log_messages
), records AS (
  SELECT topic, "partition", "offset",
    CASE WHEN regexp_matches(CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN timezone('UTC', try_strptime(replace(CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END, 'T', ' '), '%Y-%m-%d %H:%M:%S')) END AS "timestamp",
    CASE WHEN json_type(j, '$.source_ip') = 'VARCHAR' THEN json_extract_string(j, '$.source_ip') END AS source_ip,
    CASE WHEN json_type(j, '$.dest_ip') = 'VARCHAR' THEN json_extract_string(j, '$.dest_ip') END AS dest_ip,
    CASE WHEN json_type(j, '$.protocol') = 'VARCHAR' THEN json_extract_string(j, '$.protocol') END AS protocol,
    CASE WHEN json_type(j, '$.action') = 'VARCHAR' THEN json_extract_string(j, '$.action') END AS action,
    CASE WHEN json_type(j, '$.threat_label') = 'VARCHAR' THEN json_extract_string(j, '$.threat_label') END AS threat_label,
    CASE WHEN json_type(j, '$.log_type') = 'VARCHAR' THEN json_extract_string(j, '$.log_type') END AS log_type,
    CASE WHEN json_type(j, '$.bytes_transferred') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.bytes_transferred') AS BIGINT) END AS bytes_transferred,
    CASE WHEN json_type(j, '$.user_agent') = 'VARCHAR' THEN json_extract_string(j, '$.user_agent') END AS user_agent,
    CASE WHEN json_type(j, '$.request_path') = 'VARCHAR' THEN json_extract_string(j, '$.request_path') END AS request_path
  FROM payloads
)
SELECT * FROM records
