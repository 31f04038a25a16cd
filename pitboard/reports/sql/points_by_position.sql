-- uses: results_wide
SELECT driverRef, code, position, sum(points) AS points
FROM results_wide
WHERE driverRef IS NOT NULL AND code IS NOT NULL AND position IS NOT NULL
GROUP BY ALL
