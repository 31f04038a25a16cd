-- uses: modeling_table, circuit_passability, driver_track_history, team_history
SELECT
    split, resultId, year, round, race_name, driverRef, constructor_name,
    positionOrder, top3, top10, grid, driver_form,
    coalesce(d.driver_track_history, 12) AS driver_track_history,
    team_form,
    coalesce(t.team_history, 12) AS team_history,
    coalesce(c.circuit_passability, 0) AS circuit_passability,
    driver_points_pre_race, driver_pos_pre_race
FROM modeling_table
LEFT JOIN circuit_passability c USING (race_name)
LEFT JOIN driver_track_history d USING (driverRef, race_name)
LEFT JOIN team_history t USING (constructor_name)
