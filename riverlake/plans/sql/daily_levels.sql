-- uses: serving_historical_readings
SELECT date_trunc('day', reading_datetime) AS reading_date, station_id, avg(water_level) AS daily_avg_level,
       max(water_level) AS daily_max_level, min(water_level) AS daily_min_level, stddev_samp(water_level) AS daily_std_level
FROM serving_historical_readings
WHERE reading_datetime >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1, 2
ORDER BY reading_date DESC, daily_avg_level DESC NULLS LAST, station_id ASC
LIMIT 100
