-- uses: serving_stations, serving_warnings, ml_features, serving_water_levels
SELECT 'Total Stations' AS metric, CAST(count(DISTINCT station_id) AS VARCHAR) AS value FROM serving_stations
UNION ALL SELECT 'Active Warnings', CAST(count(*) AS VARCHAR) FROM serving_warnings
UNION ALL SELECT 'High Risk Stations', CAST(count(DISTINCT station_id) AS VARCHAR) FROM ml_features WHERE risk_level = 'HIGH'
UNION ALL SELECT 'Latest Reading Time', strftime(max(reading_datetime), '%Y-%m-%d %H:%M:%S.%f') FROM serving_water_levels
