-- uses: gauge_levels, gauge_thresholds, raised_warnings, warned_stations
-- High water on the warned river within 24 hours of each warning.
SELECT warning_id, time_raised, severity_level, gauges_read, gauges_high, first_high,
       (epoch_us(first_high) - epoch_us(time_raised)) / 3600000000.0 AS lead_hours,
       CASE WHEN gauges_read = 0 THEN 'unchecked' WHEN gauges_high > 0 THEN 'hit' ELSE 'false alarm' END AS outcome
FROM (
    SELECT w.warning_id, w.time_raised, w.severity_level, count(DISTINCT measure) AS gauges_read,
           count(DISTINCT measure) FILTER (water_level >= threshold) AS gauges_high,
           min(reading_datetime) FILTER (water_level >= threshold) AS first_high
    FROM raised_warnings w LEFT JOIN warned_stations USING (warning_id)
    LEFT JOIN (SELECT * FROM gauge_levels JOIN gauge_thresholds USING (measure)) l
      ON l.station_id = warned_stations.station_id AND reading_datetime BETWEEN w.time_raised AND w.time_raised + INTERVAL 24 HOUR
    GROUP BY ALL
)
