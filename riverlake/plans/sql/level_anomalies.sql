-- uses: historical_base
-- Readings more than three deviations from the mean of the same measure's readings in the three hours before.
SELECT measure, station_id, reading_id, reading_datetime, water_level, previous_mean, previous_std, previous_readings,
       (water_level - previous_mean) / previous_std AS z_score
FROM (
    SELECT *,
           avg(water_level) OVER w AS previous_mean,
           stddev_samp(water_level) OVER w AS previous_std,
           count(water_level) OVER w AS previous_readings
    FROM historical_base WHERE water_level IS NOT NULL
    WINDOW w AS (PARTITION BY measure ORDER BY reading_datetime
                 RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
WHERE previous_readings >= 3 AND previous_std > 0 AND abs((water_level - previous_mean) / previous_std) > 3
