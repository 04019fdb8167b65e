-- uses: serving_warnings
SELECT severity, severity_level, count(*) AS warning_count, avg(warning_duration_hours) AS avg_duration_hours
FROM serving_warnings GROUP BY severity, severity_level
ORDER BY severity_level ASC NULLS LAST, severity ASC NULLS LAST
