-- uses: gauge_levels
-- Quarter hours that have a level or lie between two levels at most an hour apart.
WITH l AS (SELECT measure, epoch_us(reading_datetime) AS t, water_level AS v, lead(epoch_us(reading_datetime)) OVER w AS t2, lead(water_level) OVER w AS v2
           FROM gauge_levels WINDOW w AS (PARTITION BY measure ORDER BY reading_datetime)),
     g AS (SELECT *, unnest(generate_series(t // 900000000, (t + 3600000000) // 900000000)) * 900000000 AS g FROM l)
SELECT measure, make_timestamp(g) AS grid_time, CASE WHEN g = t THEN v ELSE v + (v2 - v) * (g - t) / (t2 - t) END AS water_level, g = t AS is_measured
FROM g WHERE g = t OR (t2 - t <= 3600000000 AND g > t AND g < t2)
