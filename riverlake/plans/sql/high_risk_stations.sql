-- uses: ml_features
SELECT station_id, station_name, latitude, longitude, river_name, town, risk_level,
       count(*) AS risk_occurrence_count, avg(water_level) AS avg_risk_level, avg(rolling_avg_3h) AS avg_rolling_3h
FROM ml_features WHERE risk_level = 'HIGH'
GROUP BY station_id, station_name, latitude, longitude, river_name, town, risk_level
ORDER BY risk_occurrence_count DESC, station_id ASC
LIMIT 20
