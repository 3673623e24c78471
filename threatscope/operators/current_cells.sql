SELECT table_name, row_key, family, qualifier, arg_max(value, version_ts) AS value, max(version_ts) AS version_ts
FROM serving_cells GROUP BY table_name, row_key, family, qualifier
