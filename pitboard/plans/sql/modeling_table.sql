-- uses: race_entries, entry_labels, team_races, typed_races
WITH entries AS (
    SELECT
        e.*, split,
        row_number() OVER career AS n,
        coalesce(lag(points_ds) OVER career, 0) AS driver_points_pre_race,
        coalesce(lag(position_ds) OVER career, 20) AS driver_pos_pre_race,
        coalesce(lag(points_cs) OVER team, 0) AS constructor_points_pre_race
    FROM race_entries e
    JOIN typed_races USING (raceId)
    WHERE split IS NOT NULL
    WINDOW
        career AS (PARTITION BY split, driverId ORDER BY e.year, e.round, positionOrder, resultId),
        team AS (
            PARTITION BY split, constructorId ORDER BY e.year, e.round, positionOrder, resultId
        )
), driver_forms AS (
    SELECT
        a.resultId,
        sum(b.positionOrder * pow(0.7, a.n - b.n)) / sum(pow(0.7, a.n - b.n)) AS driver_form
    FROM entries a
    JOIN entries b ON a.split = b.split AND a.driverId = b.driverId AND b.n < a.n
    GROUP BY ALL
), teams AS (
    SELECT *, row_number() OVER (PARTITION BY split, constructorId ORDER BY raceId) AS n
    FROM team_races
), team_forms AS (
    SELECT
        a.constructorId, a.raceId,
        sum(b.mean_finish * pow(0.7, a.n - b.n)) / sum(pow(0.7, a.n - b.n)) AS team_form
    FROM teams a
    JOIN teams b ON a.split = b.split AND a.constructorId = b.constructorId AND b.n < a.n
    GROUP BY ALL
)
SELECT
    split, resultId, raceId, driverId, constructorId, year, round, race_name, circuitRef, alt,
    driverRef, constructor_name, grid, positionOrder, l.qualifying_pos, grid_penalty,
    driver_points_pre_race, driver_pos_pre_race,
    coalesce(driver_form, 15) AS driver_form, coalesce(team_form, 15) AS team_form,
    constructor_points_pre_race, top3, top10, DNF, pos_gain_loss
FROM entries
JOIN entry_labels l USING (resultId)
LEFT JOIN driver_forms USING (resultId)
LEFT JOIN team_forms USING (constructorId, raceId)
