-- uses: serving_stations, serving_water_levels
SELECT s.river_name, s.town, count(DISTINCT s.station_id) AS station_count, avg(l.water_level) AS avg_water_level,
       max(l.water_level) AS max_water_level, min(l.water_level) AS min_water_level
FROM serving_stations s LEFT JOIN serving_water_levels l ON s.station_id = l.station_id
WHERE s.river_name IS NOT NULL
GROUP BY s.river_name, s.town
ORDER BY avg_water_level DESC NULLS LAST, s.river_name ASC NULLS LAST, s.town ASC NULLS LAST
LIMIT 20
