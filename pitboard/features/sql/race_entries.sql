-- uses: listed_entries, current_qualifying
SELECT
    resultId, raceId, driverId, constructorId, year, round, race_name, circuitRef, alt,
    driverRef, constructor_name, status, grid, positionOrder, qualifying_pos,
    points_ds, position_ds, wins_ds, points_cs, position_cs, wins_cs
FROM listed_entries
LEFT JOIN current_qualifying USING (raceId, driverId, constructorId)
LEFT JOIN (
    SELECT raceId, driverId, points AS points_ds, position AS position_ds, wins AS wins_ds
    FROM driver_standings
    QUALIFY driverStandingsId = max(driverStandingsId) OVER (PARTITION BY raceId, driverId)
) USING (raceId, driverId)
LEFT JOIN (
    SELECT raceId, constructorId, points AS points_cs, position AS position_cs, wins AS wins_cs
    FROM constructor_standings
    QUALIFY constructorStandingsId
        = max(constructorStandingsId) OVER (PARTITION BY raceId, constructorId)
) USING (raceId, constructorId)
