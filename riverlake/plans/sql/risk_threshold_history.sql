-- Exact thresholds over what had been fetched by each date (the job's are within 0.02 of the ranks).
WITH r AS (
    SELECT id, date, value,
           (CASE WHEN regexp_matches(date_time, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN try_cast(date_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                 ELSE try_cast(date_time AS TIMESTAMP) END) AS t
    FROM reading_items WHERE feed = 'historical-readings'
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY value DESC NULLS LAST, date_time DESC NULLS LAST, measure DESC NULLS LAST) = 1),
p AS (SELECT *, lead(date) OVER (PARTITION BY id ORDER BY date) AS until FROM r)
SELECT d.date, quantile_disc(value, 0.9) AS high, quantile_disc(value, 0.7) AS medium, count(value) AS n_values
FROM (SELECT DISTINCT date FROM r) d LEFT JOIN p ON p.date <= d.date AND (until IS NULL OR d.date < until) AND t IS NOT NULL AND value IS NOT NULL
GROUP BY d.date
