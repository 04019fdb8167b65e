-- uses: serving_warnings
SELECT area_name, count(*) AS warning_count FROM serving_warnings GROUP BY area_name
ORDER BY warning_count DESC, area_name ASC NULLS LAST LIMIT 10
