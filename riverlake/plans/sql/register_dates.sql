-- Fetch dates of the station register, version k being the k-th date.
SELECT date AS d, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS k FROM (SELECT DISTINCT date FROM station_items)
