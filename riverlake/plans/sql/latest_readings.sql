-- Newest reading per measure over both feeds, after one row per id (latest date, then greatest value).
SELECT measure, station_id, reading_id, reading_datetime, value FROM (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY reading_datetime DESC, reading_id DESC) AS rn
    FROM (
        SELECT id AS reading_id, measure, split_part(regexp_extract(measure, '[^/]*$'), '-', 1) AS station_id,
               (CASE WHEN regexp_matches(date_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                     ELSE try_cast(date_time AS TIMESTAMP) END) AS reading_datetime,
               value
        FROM (
            SELECT *, row_number() OVER (
                       PARTITION BY id
                       ORDER BY date DESC, value DESC NULLS LAST, date_time DESC NULLS LAST, measure DESC NULLS LAST) AS rn
            FROM reading_items
        ) WHERE rn = 1
    ) WHERE reading_datetime IS NOT NULL
) WHERE rn = 1
