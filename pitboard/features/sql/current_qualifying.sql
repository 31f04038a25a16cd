SELECT raceId, driverId, constructorId, position AS qualifying_pos
FROM qualifying
QUALIFY qualifyId = max(qualifyId) OVER (PARTITION BY raceId, driverId, constructorId)
