-- uses: team_races
WITH numbered AS (
    SELECT
        *,
        row_number() OVER w AS n,
        coalesce(lag(points_cs) OVER w, 0) AS constructor_points_pre_race,
        coalesce(lag(position_cs) OVER w, 10) AS constructor_pos_pre_race
    FROM team_races
    WINDOW w AS (PARTITION BY constructorId ORDER BY year, round, raceId)
)
SELECT
    a.constructorId, a.raceId, a.constructor_points_pre_race, a.constructor_pos_pre_race,
    coalesce(sum(b.mean_finish * pow(0.7, a.n - b.n)) / sum(pow(0.7, a.n - b.n)), 15) AS team_form
FROM numbered a
LEFT JOIN numbered b ON a.constructorId = b.constructorId AND b.n < a.n
GROUP BY ALL
