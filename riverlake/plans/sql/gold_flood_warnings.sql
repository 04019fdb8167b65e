SELECT trim(id, ' ') AS id, trim(description, ' ') AS description, trim(ea_area_name, ' ') AS ea_area_name,
       trim(flood_area_id, ' ') AS flood_area_id, is_tidal AS isTidal, trim(message, ' ') AS message,
       trim(severity, ' ') AS severity, severity_level,
       try_cast(trim(time_message_changed, ' ') AS TIMESTAMP) AS time_message_changed,
       try_cast(trim(time_raised, ' ') AS TIMESTAMP) AS time_raised,
       try_cast(trim(time_severity_changed, ' ') AS TIMESTAMP) AS time_severity_changed,
       TIMESTAMP '2024-05-01 00:00:00' AS ingested_at
FROM warning_items WHERE date = (SELECT max(date) FROM warning_items)
