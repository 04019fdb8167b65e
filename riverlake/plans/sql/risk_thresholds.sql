-- uses: historical_base
-- Exact 0.9 and 0.7 quantiles: the smallest level v with at least q*n levels <= v.
SELECT min(v) FILTER (WHERE cum * 10 >= 9 * n) AS high,
       min(v) FILTER (WHERE cum * 10 >= 7 * n) AS medium,
       CAST(coalesce(max(n), 0) AS BIGINT) AS n_values
FROM (
    SELECT v, sum(c) OVER (ORDER BY v ROWS UNBOUNDED PRECEDING) AS cum, sum(c) OVER () AS n
    FROM (SELECT water_level AS v, count(*) AS c FROM historical_base WHERE water_level IS NOT NULL GROUP BY water_level)
)
