-- uses: register_all_versions, register_dates
SELECT v.k AS version, CAST(v.d AS TIMESTAMP) AS committed_at, 'WRITE' AS operation,
       (SELECT count(*) FROM register_all_versions r WHERE r._version = v.k) AS row_count
FROM register_dates v ORDER BY version DESC
