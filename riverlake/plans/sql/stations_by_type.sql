-- uses: serving_stations
SELECT station_id, station_name, station_type, river_name, town, latitude, longitude
FROM serving_stations ORDER BY station_id LIMIT 500
