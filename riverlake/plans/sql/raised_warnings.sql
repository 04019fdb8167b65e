-- Warnings of level 1 to 3 by id and time raised.
SELECT warning_id, time_raised, min(severity_level) AS severity_level
FROM (SELECT regexp_extract(id, '[^/]*$') AS warning_id, try_cast(trim(time_raised, ' ') AS TIMESTAMP) AS time_raised, severity_level
      FROM warning_items)
WHERE time_raised IS NOT NULL
GROUP BY ALL HAVING min(severity_level) BETWEEN 1 AND 3
