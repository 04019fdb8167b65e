-- uses: raised_warnings
-- Warnings linked by 24 hours and the same area or 30 km, directly or through others.
SELECT * FROM (
WITH RECURSIVE a AS (SELECT trim(notation, ' ') AS warning_id, lat, long FROM area_items
           WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long)
           QUALIFY row_number() OVER (PARTITION BY warning_id ORDER BY date DESC, lat, long) = 1),
     w AS (SELECT row_number() OVER (ORDER BY time_raised, warning_id) AS n, * FROM raised_warnings LEFT JOIN a USING (warning_id)),
     l AS (SELECT x.n AS a, y.n AS b FROM w x JOIN w y ON y.time_raised BETWEEN x.time_raised - INTERVAL 24 HOUR AND x.time_raised + INTERVAL 24 HOUR
           WHERE x.warning_id = y.warning_id OR 12742 * asin(least(1, sqrt(sin(radians(x.lat - y.lat) / 2) ** 2
                  + cos(radians(x.lat)) * cos(radians(y.lat)) * sin(radians(x.long - y.long) / 2) ** 2))) <= 30),
     c AS (SELECT n, n AS label FROM w UNION SELECT l.b, c.label FROM c JOIN l ON l.a = c.n WHERE c.label < l.b),
     i AS (SELECT n, min(label) AS label FROM c GROUP BY n)
SELECT min(time_raised) AS first_raised, arg_min(warning_id, (time_raised, warning_id)) AS first_warning_id, max(time_raised) AS last_raised,
       count(*) AS warning_count, count(DISTINCT warning_id) AS area_count, min(severity_level) AS severity_level
FROM i JOIN w USING (n) GROUP BY label
)
