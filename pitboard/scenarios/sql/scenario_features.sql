-- uses: latest_driver_state, race_overtake_index
SELECT
    driverRef, r.race_name, grid::INTEGER AS grid, driver_form, driver_track_history, team_form,
    team_history, circuit_passability, driver_points_pre_race, driver_pos_pre_race
FROM latest_driver_state, race_overtake_index r, range(1, 21) slots(grid)
