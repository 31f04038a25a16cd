-- uses: listed_entries
SELECT year, count(*) AS entries, avg(fastestLapSpeed) AS mean_speed
FROM listed_entries
WHERE isfinite(fastestLapSpeed)
GROUP BY ALL
