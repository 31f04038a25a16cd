-- uses: results_wide
SELECT (row_number() OVER (ORDER BY num_fastest_laps DESC, driverId))::INTEGER AS place, *
FROM (
    SELECT driverId, code, driverRef, count(*) AS num_fastest_laps
    FROM results_wide
    WHERE rank = 1 AND code IS NOT NULL AND driverRef IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 20
