-- uses: results_wide
SELECT (row_number() OVER (ORDER BY points DESC, driverId))::INTEGER AS place, *
FROM (
    SELECT driverId, driverRef, surname, code, sum(points) AS points
    FROM results_wide
    WHERE driverRef IS NOT NULL AND surname IS NOT NULL AND code IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 20
