-- uses: serving_historical_readings
SELECT station_id, reading_id, reading_datetime, water_level FROM serving_historical_readings
WHERE station_id IN (SELECT station_id FROM serving_historical_readings GROUP BY station_id
                     ORDER BY count(*) DESC, station_id LIMIT 5)
ORDER BY station_id, reading_datetime, reading_id
