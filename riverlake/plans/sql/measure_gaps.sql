-- Gaps of more than one hour between consecutive readings of a measure (one row per id, both feeds).
SELECT measure, station_id, prev AS gap_start, reading_datetime AS gap_end,
       (epoch_us(reading_datetime) - epoch_us(prev)) / 3600000000.0 AS gap_hours
FROM (
    SELECT measure, station_id, reading_datetime,
           lag(reading_datetime) OVER (PARTITION BY measure ORDER BY reading_datetime, reading_id) AS prev
    FROM (
        SELECT id AS reading_id, measure, split_part(regexp_extract(measure, '[^/]*$'), '-', 1) AS station_id,
               (CASE WHEN regexp_matches(date_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                     ELSE try_cast(date_time AS TIMESTAMP) END) AS reading_datetime
        FROM (
            SELECT *, row_number() OVER (
                       PARTITION BY id
                       ORDER BY date DESC, value DESC NULLS LAST, date_time DESC NULLS LAST, measure DESC NULLS LAST) AS rn
            FROM reading_items
        ) WHERE rn = 1
    ) WHERE reading_datetime IS NOT NULL
)
WHERE epoch_us(reading_datetime) - epoch_us(prev) > 3600000000
