-- uses: listed_entries
SELECT kind, value, row_number() OVER (PARTITION BY kind ORDER BY value) AS seq
FROM (
    SELECT 'race' AS kind, race_name AS value FROM listed_entries WHERE split = 'test'
    UNION
    SELECT 'driver', driverRef FROM listed_entries WHERE split = 'test'
)
WHERE value IS NOT NULL
