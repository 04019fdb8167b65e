-- One row per reading id of the historical-readings feed: latest delivery date, then greatest value (null lowest).
SELECT * FROM (
    SELECT id AS reading_id,
           split_part(regexp_extract(measure, '[^/]*$'), '-', 1) AS station_id,
           measure,
           (CASE WHEN regexp_matches(date_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE try_cast(date_time AS TIMESTAMP) END) AS reading_datetime,
           value AS water_level,
           TIMESTAMP '2024-05-01 00:00:00' AS processed_at
    FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY id
                   ORDER BY date DESC, value DESC NULLS LAST, date_time DESC NULLS LAST, measure DESC NULLS LAST) AS rn
        FROM reading_items
        WHERE feed = 'historical-readings'
    )
    WHERE rn = 1
) WHERE reading_datetime IS NOT NULL
