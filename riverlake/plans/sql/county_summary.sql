-- uses: serving_areas, serving_warnings, serving_stations
SELECT a.county, count(DISTINCT s.station_id) AS station_count, count(DISTINCT w.warning_id) AS warning_count,
       avg(s.latitude) AS avg_latitude, avg(s.longitude) AS avg_longitude
FROM serving_areas a
LEFT JOIN serving_warnings w ON a.area_id = w.flood_area_id
LEFT JOIN serving_stations s ON a.river_or_sea = s.river_name
WHERE a.county IS NOT NULL
GROUP BY a.county
ORDER BY warning_count DESC, station_count DESC, a.county ASC
