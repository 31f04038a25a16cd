-- uses: results_wide, current_qualifying
SELECT
    resultId,
    (positionOrder <= 3)::INTEGER AS top3,
    (positionOrder <= 10)::INTEGER AS top10,
    CASE WHEN regexp_matches(status, 'Finished|\+|=') THEN 0 ELSE 1 END AS DNF,
    coalesce(q.qualifying_pos, grid) AS qualifying_pos,
    grid - coalesce(q.qualifying_pos, grid) AS grid_penalty,
    grid - positionOrder AS pos_gain_loss
FROM results_wide
LEFT JOIN current_qualifying q USING (raceId, driverId, constructorId)
