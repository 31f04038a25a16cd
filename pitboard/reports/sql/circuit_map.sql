-- uses: listed_entries
SELECT circuitId, circuit_name AS name, country, lat, lng, count(DISTINCT raceId) AS num_races
FROM listed_entries
GROUP BY ALL
