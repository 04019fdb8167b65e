-- uses: ml_features_typed
SELECT station_id, station_name, latitude, longitude, river_name, town, reading_id, reading_datetime, water_level,
       level_change, rolling_avg_3h, rolling_std_3h, risk_level, processed_at
FROM ml_features_typed
