-- uses: race_entries
SELECT
    resultId, raceId, driverId,
    coalesce(lag(points_ds) OVER w, 0) AS driver_points_pre_race,
    coalesce(lag(position_ds) OVER w, 20) AS driver_pos_pre_race,
    coalesce(lag(wins_ds) OVER w, 0) AS driver_wins_pre_race
FROM race_entries
WINDOW w AS (PARTITION BY driverId ORDER BY year, round, positionOrder, resultId)
