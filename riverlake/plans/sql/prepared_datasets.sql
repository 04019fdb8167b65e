-- uses: serving_stations, serving_water_levels, serving_historical_readings, serving_warnings
SELECT 'prepared_stations' AS dataset, count(*) AS row_count FROM serving_stations
UNION ALL SELECT 'prepared_readings', count(*) FROM serving_water_levels
UNION ALL SELECT 'prepared_historical', count(*) FROM serving_historical_readings
UNION ALL SELECT 'prepared_warnings', count(*) FROM serving_warnings
