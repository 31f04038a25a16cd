-- uses: listed_entries
SELECT year, max(fastestLapSpeed) AS max_speed FROM listed_entries WHERE rank = 1 GROUP BY ALL
