-- uses: serving_warnings
SELECT severity, count(*) AS warning_count FROM serving_warnings GROUP BY severity ORDER BY severity ASC NULLS FIRST
