-- uses: history_features
SELECT
    driverRef, resultId, year, round, race_name, constructor_name, driver_form,
    driver_track_history, team_form, team_history, driver_points_pre_race, driver_pos_pre_race
FROM history_features
WHERE split = 'test' AND driverRef IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY driverRef ORDER BY year DESC, round DESC, positionOrder DESC, resultId DESC
) = 1
