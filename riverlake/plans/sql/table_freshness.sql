-- uses: serving_stations, serving_water_levels, serving_historical_readings, serving_warnings, serving_areas
SELECT 'stations_delta' AS table_name, count(*) AS record_count, min(processed_at) AS first_processed, max(processed_at) AS last_processed FROM serving_stations
UNION ALL SELECT 'water_levels_delta', count(*), min(processed_at), max(processed_at) FROM serving_water_levels
UNION ALL SELECT 'historical_readings_delta', count(*), min(processed_at), max(processed_at) FROM serving_historical_readings
UNION ALL SELECT 'flood_warnings_delta', count(*), min(processed_at), max(processed_at) FROM serving_warnings
UNION ALL SELECT 'flood_areas_delta', count(*), min(processed_at), max(processed_at) FROM serving_areas
