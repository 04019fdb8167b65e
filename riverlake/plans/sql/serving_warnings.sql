-- Warnings with repeats across polls collapsed; duration in hours floored at zero.
SELECT regexp_extract(id, '[^/]*$') AS warning_id,
       trim(flood_area_id, ' ') AS flood_area_id,
       trim(severity, ' ') AS severity,
       severity_level,
       try_cast(time_raised AS TIMESTAMP) AS time_raised,
       CASE WHEN try_cast(time_raised AS TIMESTAMP) IS NULL OR try_cast(time_message_changed AS TIMESTAMP) IS NULL THEN NULL
            ELSE greatest((epoch_us(try_cast(time_message_changed AS TIMESTAMP)) - epoch_us(try_cast(time_raised AS TIMESTAMP))) / 3600000000.0, 0.0)
       END AS warning_duration_hours,
       array_to_string(list_transform(string_split(lower(trim(ea_area_name, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS area_name,
       array_to_string(list_transform(string_split(lower(trim(flood_area.county, ' ')), ' '), lambda w: upper(w[1:1]) || w[2:]), ' ') AS county,
       trim(description, ' ') AS description,
       TIMESTAMP '2024-05-01 00:00:00' AS processed_at
FROM (SELECT DISTINCT id, description, ea_area_name, ea_region_name, flood_area, flood_area_id, is_tidal, message,
                      severity, severity_level, time_message_changed, time_raised, time_severity_changed
      FROM warning_items)
