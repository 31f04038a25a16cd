-- uses: listed_entries
SELECT constructor_name, count(*) AS entries, avg(positionOrder) AS team_history
FROM listed_entries
WHERE split = 'train' AND constructor_name IS NOT NULL
GROUP BY ALL
