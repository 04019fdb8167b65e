-- uses: serving_stations, serving_warnings, ml_features, serving_water_levels
SELECT 'Total Stations (Delta)' AS metric, CAST(count(DISTINCT station_id) AS VARCHAR) AS value,
       strftime(max(processed_at), '%Y-%m-%d %H:%M:%S.%f') AS last_updated FROM serving_stations
UNION ALL SELECT 'Active Warnings (Delta)', CAST(count(*) AS VARCHAR), strftime(max(processed_at), '%Y-%m-%d %H:%M:%S.%f') FROM serving_warnings
UNION ALL SELECT 'High Risk Stations (Delta)', CAST(count(DISTINCT station_id) AS VARCHAR), strftime(max(processed_at), '%Y-%m-%d %H:%M:%S.%f')
          FROM ml_features WHERE risk_level = 'HIGH'
UNION ALL SELECT 'Latest Reading Time (Delta)', strftime(max(reading_datetime), '%Y-%m-%d %H:%M:%S.%f'),
          strftime(max(processed_at), '%Y-%m-%d %H:%M:%S.%f') FROM serving_water_levels
