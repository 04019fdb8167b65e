-- uses: ml_features, serving_stations
SELECT s.station_type, f.risk_level, count(*) AS record_count, avg(f.water_level) AS avg_water_level,
       avg(f.level_change) AS avg_level_change, avg(f.rolling_avg_3h) AS avg_rolling_3h,
       avg(f.rolling_std_3h) AS avg_rolling_std_3h
FROM ml_features f JOIN serving_stations s ON f.station_id = s.station_id
GROUP BY s.station_type, f.risk_level
ORDER BY s.station_type ASC NULLS LAST, f.risk_level ASC NULLS LAST
