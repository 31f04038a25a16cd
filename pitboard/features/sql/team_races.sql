-- uses: race_entries, typed_races
SELECT
    constructorId, raceId, e.year, e.round, split, points_cs, position_cs,
    count(*) AS cars, avg(positionOrder) AS mean_finish
FROM race_entries e
JOIN typed_races USING (raceId)
GROUP BY ALL
