-- uses: historical_base, serving_stations, risk_thresholds
-- Readings of known stations with level change, rolling mean and deviation, and risk level.
SELECT h.station_id, s.station_name, s.latitude, s.longitude, s.river_name, s.town, h.reading_id, h.reading_datetime,
       h.water_level,
       h.water_level - lag(h.water_level) OVER (PARTITION BY h.station_id ORDER BY h.reading_datetime, h.reading_id) AS level_change,
       avg(h.water_level) OVER w AS rolling_avg_3h,
       stddev_samp(h.water_level) OVER w AS rolling_std_3h,
       CASE WHEN h.water_level IS NULL THEN NULL
            WHEN h.water_level >= t.high THEN 'HIGH'
            WHEN h.water_level >= t.medium THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level,
       TIMESTAMP '2024-05-01 00:00:00' AS processed_at,
       s.station_type
FROM historical_base h
JOIN serving_stations s ON h.station_id = s.station_id
CROSS JOIN risk_thresholds t
WINDOW w AS (PARTITION BY h.station_id ORDER BY h.reading_datetime RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND CURRENT ROW)
