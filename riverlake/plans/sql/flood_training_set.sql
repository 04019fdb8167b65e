-- uses: gauge_levels, raised_warnings, warned_stations
-- Daily levels of each gauge, and whether its river was warned on the next day.
SELECT measure, station_id, day, level_count, mean_level, max_level, last_level,
       last_level - lag(last_level) OVER (PARTITION BY measure ORDER BY day) AS level_change,
       (SELECT avg(water_level) FROM gauge_levels g WHERE g.measure = d.measure AND g.reading_datetime::DATE BETWEEN d.day - 6 AND d.day) AS mean_level_7d,
       CASE WHEN day + 1 <= (SELECT max(time_raised)::DATE FROM raised_warnings)
            THEN (station_id, day + 1) IN (SELECT (s.station_id, time_raised::DATE) FROM raised_warnings JOIN warned_stations s USING (warning_id)) END
       AS warned_next_day
FROM (SELECT measure, station_id, reading_datetime::DATE AS day, count(*) AS level_count, avg(water_level) AS mean_level,
             max(water_level) AS max_level, arg_max(water_level, reading_datetime) AS last_level
      FROM gauge_levels GROUP BY ALL) d
