-- uses: serving_stations, serving_water_levels, historical_base, serving_areas
WITH newest AS (
    SELECT station_id, measure, reading_id, reading_datetime, water_level FROM (
        SELECT *, row_number() OVER (PARTITION BY measure ORDER BY reading_datetime DESC, reading_id DESC) AS rn
        FROM serving_water_levels WHERE reading_datetime IS NOT NULL AND split_part(regexp_extract(measure, '[^/]*$'), '-', 2) = 'level' AND coalesce(water_level, 0) <> -999
    ) WHERE rn = 1
),
q AS (
    SELECT measure, min(v) FILTER (WHERE cum * 10 >= 9 * n) AS measure_q90 FROM (
        SELECT measure, v, sum(c) OVER (PARTITION BY measure ORDER BY v ROWS UNBOUNDED PRECEDING) AS cum,
               sum(c) OVER (PARTITION BY measure) AS n
        FROM (SELECT measure, water_level AS v, count(*) AS c FROM historical_base
              WHERE water_level IS NOT NULL AND split_part(regexp_extract(measure, '[^/]*$'), '-', 2) = 'level' AND coalesce(water_level, 0) <> -999 GROUP BY measure, water_level)
    ) GROUP BY measure
),
live AS (
    SELECT a.river_or_sea AS river_name, count(DISTINCT regexp_extract(w.id, '[^/]*$')) AS warnings_in_force
    FROM warning_items w JOIN serving_areas a ON trim(w.flood_area_id, ' ') = a.area_id
    WHERE w.date = (SELECT max(date) FROM warning_items) AND w.severity_level BETWEEN 1 AND 3
    GROUP BY a.river_or_sea
)
SELECT s.station_id, s.station_name, s.river_name, n.measure, n.reading_id, n.reading_datetime, n.water_level, q.measure_q90,
       l.warnings_in_force
FROM serving_stations s
JOIN newest n ON s.station_id = n.station_id
JOIN q ON n.measure = q.measure
JOIN live l ON s.river_name = l.river_name
WHERE s.river_name IS NOT NULL AND n.water_level >= q.measure_q90
