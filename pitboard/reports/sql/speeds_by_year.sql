-- uses: listed_entries
SELECT year, fastestLapSpeed AS speed, count(*) AS entries
FROM listed_entries
WHERE isfinite(fastestLapSpeed)
GROUP BY ALL
