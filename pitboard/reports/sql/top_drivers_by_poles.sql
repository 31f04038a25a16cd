-- uses: results_wide
SELECT (row_number() OVER (ORDER BY num_poles DESC, driverId))::INTEGER AS place, *
FROM (
    SELECT driverId, code, driverRef, count(*) AS num_poles
    FROM results_wide
    WHERE grid = 1 AND code IS NOT NULL AND driverRef IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 20
