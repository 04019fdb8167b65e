-- uses: serving_historical_readings
SELECT 'historical_readings_delta' AS table_name, station_id, year, month, count(*) AS record_count,
       min(reading_datetime) AS earliest_reading, max(reading_datetime) AS latest_reading
FROM serving_historical_readings GROUP BY station_id, year, month
ORDER BY year DESC, month DESC, record_count DESC, station_id ASC
LIMIT 50
