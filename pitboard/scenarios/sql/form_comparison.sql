-- uses: latest_driver_state, race_overtake_index
SELECT
    driverRef, r.race_name,
    unnest(['Driver Avg Form', 'Team Power', 'Circuit Difficulty']) AS metric,
    unnest([driver_form, team_form, (1 - circuit_passability) * 10]) AS score
FROM latest_driver_state, race_overtake_index r
