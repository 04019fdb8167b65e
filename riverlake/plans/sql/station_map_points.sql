-- uses: serving_stations
SELECT station_id, station_name AS name, latitude, longitude, coalesce(river_name, 'N/A') AS river_name,
       coalesce(town, 'N/A') AS town, avg(latitude) OVER () AS center_latitude, avg(longitude) OVER () AS center_longitude
FROM (SELECT * FROM serving_stations ORDER BY station_id LIMIT 1000)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
