-- uses: register_all_versions
SELECT station_id, station_name, river_name, town, status, latitude, longitude, CAST(_version + 1 AS INTEGER) AS _version,
       CAST(NULL AS VARCHAR) AS phone
FROM register_all_versions
WHERE _version = (SELECT max(_version) FROM register_all_versions)
