-- What each fetch date of resent history adds to, revises in and repeats of the readings before it.
WITH r AS (SELECT id, date, max(value) AS value, count(*) AS n FROM reading_items WHERE feed = 'historical-readings' GROUP BY id, date),
     c AS (SELECT *, lag(date) OVER o IS NULL AS added, value IS DISTINCT FROM lag(value) OVER o AS differs
           FROM r WINDOW o AS (PARTITION BY id ORDER BY date))
SELECT date, sum(n)::BIGINT AS rows_received, count(*) FILTER (added) AS new_readings, count(*) FILTER (NOT added AND differs) AS revised_readings,
       count(*) FILTER (NOT added AND NOT differs) AS unchanged_readings,
       (sum(count(*) FILTER (added)) OVER (ORDER BY date))::BIGINT AS table_rows
FROM c GROUP BY date
