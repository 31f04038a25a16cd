-- uses: listed_entries
SELECT race_name, count(*) AS entries, avg(grid - positionOrder) AS circuit_passability
FROM listed_entries
WHERE split = 'train' AND race_name IS NOT NULL
GROUP BY ALL
