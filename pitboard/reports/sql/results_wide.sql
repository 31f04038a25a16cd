-- uses: typed_results, typed_drivers, typed_constructors
-- uses: typed_races, typed_statuses, typed_circuits
SELECT
    resultId, raceId, driverId, constructorId, statusId, grid, position, positionText,
    positionOrder, points, laps, milliseconds, fastestLap, rank, fastest_lap_ms, fastestLapSpeed,
    driverRef, number AS driver_number, code, forename, surname, dob,
    nationality AS driver_nationality,
    constructorRef, constructor_name, constructor_nationality,
    year, round, circuitId, race_name, race_date, start_ms,
    status,
    circuitRef, circuit_name, location, country, lat, lng, alt
FROM typed_results
LEFT JOIN typed_drivers USING (driverId)
LEFT JOIN typed_constructors USING (constructorId)
LEFT JOIN typed_races USING (raceId)
LEFT JOIN typed_statuses USING (statusId)
LEFT JOIN typed_circuits USING (circuitId)
