-- uses: serving_water_levels, serving_stations
SELECT reading_id, station_id, latitude, longitude, water_level,
       CASE WHEN max(water_level) OVER () = min(water_level) OVER () THEN NULL
            ELSE (water_level - min(water_level) OVER ()) / (max(water_level) OVER () - min(water_level) OVER ()) END AS intensity,
       avg(latitude) OVER () AS center_latitude, avg(longitude) OVER () AS center_longitude
FROM (SELECT l.reading_id, l.station_id, s.latitude, s.longitude, l.water_level
      FROM serving_water_levels l JOIN serving_stations s ON l.station_id = s.station_id
      WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL AND l.water_level IS NOT NULL)
