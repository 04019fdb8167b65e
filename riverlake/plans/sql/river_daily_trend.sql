-- uses: serving_stations, historical_base
-- Per river and UTC day: mean change from each level measure's previous reading, readings and stations.
SELECT s.river_name, CAST(reading_datetime AS DATE) AS reading_date, avg(level_change) AS avg_level_change,
       count(*) AS reading_count, count(DISTINCT s.station_id) AS station_count
FROM (
    SELECT *, water_level - lag(water_level) OVER (PARTITION BY measure ORDER BY reading_datetime, reading_id) AS level_change
    FROM historical_base
    WHERE split_part(regexp_extract(measure, '[^/]*$'), '-', 2) = 'level' AND coalesce(water_level, 0) <> -999
) h JOIN serving_stations s ON h.station_id = s.station_id
WHERE s.river_name IS NOT NULL
GROUP BY s.river_name, CAST(reading_datetime AS DATE)
