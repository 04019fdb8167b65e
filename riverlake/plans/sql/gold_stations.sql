SELECT trim(id, ' ') AS id, trim(station_reference, ' ') AS station_reference, array_to_string(list_transform(string_split(lower(trim(label, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS label,
       trim(notation, ' ') AS notation, array_to_string(list_transform(string_split(lower(trim(town, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS town, array_to_string(list_transform(string_split(lower(trim(river_name, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS river_name,
       trim(rloi_id, ' ') AS rloi_id, trim(catchment_name, ' ') AS catchment_name, trim(wiski_id, ' ') AS wiski_id,
       easting, northing, lat, long, trim(status, ' ') AS status, trim(date_opened, ' ') AS date_opened,
       TIMESTAMP '2024-05-01 00:00:00' AS ingested_at
FROM station_items WHERE date = (SELECT max(date) FROM station_items)
