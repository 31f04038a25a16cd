-- uses: race_entries
SELECT
    resultId, raceId, constructorId,
    coalesce(lag(points_cs) OVER w, 0) AS constructor_points_pre_race,
    coalesce(lag(position_cs) OVER w, 10) AS constructor_pos_pre_race
FROM race_entries
WINDOW w AS (PARTITION BY constructorId ORDER BY year, round, positionOrder, resultId)
