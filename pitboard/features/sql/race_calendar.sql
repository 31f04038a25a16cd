-- uses: typed_races, typed_circuits
SELECT raceId, year, round, race_name, race_date, start_ms, circuitId, circuitRef, alt, split
FROM typed_races
LEFT JOIN typed_circuits USING (circuitId)
