SELECT id, trim(notation, ' ') AS notation, array_to_string(list_transform(string_split(lower(trim(label, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS label, array_to_string(list_transform(string_split(lower(trim(county, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS county,
       array_to_string(list_transform(string_split(lower(trim(ea_area_name, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS ea_area_name, array_to_string(list_transform(string_split(lower(trim(flood_watch_area, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS flood_watch_area, trim(fwd_code, ' ') AS fwd_code,
       lat, long, trim(polygon, ' ') AS polygon, trim(quick_dial_number, ' ') AS quick_dial_number,
       array_to_string(list_transform(string_split(lower(trim(river_or_sea, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS river_or_sea, trim(description, ' ') AS description,
       TIMESTAMP '2024-05-01 00:00:00' AS ingested_at
FROM area_items WHERE date = (SELECT max(date) FROM area_items)
