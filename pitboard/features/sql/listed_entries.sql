-- The results of listed races.
-- uses: results_wide, typed_races
SELECT
    w.*, split,
    CASE WHEN regexp_matches(status, 'Finished|\+|=') THEN 0 ELSE 1 END AS DNF
FROM results_wide w
JOIN typed_races USING (raceId)
