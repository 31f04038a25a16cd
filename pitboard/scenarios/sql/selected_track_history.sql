-- uses: latest_driver_state, race_overtake_index, driver_track_history
SELECT
    driverRef, race_name, coalesce(entries, 0) AS past_entries,
    coalesce(h.driver_track_history, 12) AS selected_history, latest_history
FROM (
    SELECT driverRef, r.race_name, driver_track_history AS latest_history
    FROM latest_driver_state, race_overtake_index r
)
LEFT JOIN driver_track_history h USING (driverRef, race_name)
