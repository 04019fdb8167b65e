-- One row per warning episode (warning id, raise time) across the polls that saw it.
SELECT warning_id, time_raised, count(DISTINCT date) AS polls, count(*) AS rows, min(date) AS first_poll,
       max(date) AS last_poll, count(DISTINCT severity_level) AS severity_levels,
       min(severity_level) AS most_severe_level,
       arg_max_null(severity_level, (date, coalesce(severity_level, -2147483648))) AS latest_severity_level
FROM (SELECT regexp_extract(id, '[^/]*$') AS warning_id, try_cast(trim(time_raised, ' ') AS TIMESTAMP) AS time_raised,
             severity_level, date FROM warning_items)
GROUP BY warning_id, time_raised
