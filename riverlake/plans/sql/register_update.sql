-- uses: register_all_versions
WITH last AS (SELECT * FROM register_all_versions WHERE _version = (SELECT max(_version) FROM register_all_versions)),
     picked AS (SELECT station_id FROM last ORDER BY station_id LIMIT 5)
SELECT station_id, station_name, river_name, town,
       CASE WHEN station_id IN (SELECT station_id FROM picked) OR station_id = 'not-a-station' THEN 'statusSuspended' ELSE status END AS status,
       latitude, longitude, CAST(_version + 1 AS INTEGER) AS _version
FROM last
