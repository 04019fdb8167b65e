-- uses: register_all_versions, register_dates
SELECT * FROM register_all_versions
WHERE _version = (SELECT max(k) FROM register_dates
                  WHERE CAST(d AS TIMESTAMP) <= (SELECT CAST(d AS TIMESTAMP) + INTERVAL 12 HOUR FROM register_dates
                                                 WHERE k = (SELECT least(1, max(k)) FROM register_dates)))
