-- uses: gauge_levels
-- The station with levels at the smallest great-circle distance from each area.
WITH a AS (SELECT trim(notation, ' ') AS area_id, lat, long FROM area_items WHERE lat IS NOT NULL AND long IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY date DESC, lat, long) = 1),
     s AS (SELECT regexp_extract(id, '[^/]*$') AS station_id, lat, long FROM station_items WHERE lat IS NOT NULL AND long IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC, lat, long) = 1),
     d AS (SELECT area_id, station_id, 12742 * asin(sqrt(sin(radians(a.lat - s.lat) / 2) ** 2
                  + cos(radians(a.lat)) * cos(radians(s.lat)) * sin(radians(a.long - s.long) / 2) ** 2)) AS km
           FROM a, s WHERE station_id IN (SELECT station_id FROM gauge_levels))
SELECT area_id, arg_min(station_id, (km, station_id)) AS station_id, min(km) AS distance_km
FROM (SELECT DISTINCT trim(notation, ' ') AS area_id FROM area_items) LEFT JOIN d USING (area_id) GROUP BY area_id
