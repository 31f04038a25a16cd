-- uses: results_wide
SELECT resultId, raceId, race_date, fastestLap, code FROM results_wide WHERE rank = 1
