-- uses: serving_historical_readings
SELECT hour, month, avg(water_level) AS avg_water_level, count(*) AS reading_count
FROM serving_historical_readings GROUP BY hour, month ORDER BY month, hour
