-- uses: listed_entries
SELECT
    row_number() OVER (ORDER BY year, round, positionOrder, resultId) AS seq,
    resultId, year, round, positionOrder, raceId, driverId, constructorId
FROM listed_entries
