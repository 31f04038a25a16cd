-- uses: results_wide
SELECT row_number() OVER (ORDER BY mean_gain DESC, driverRef) AS place, *
FROM (
    SELECT driverRef, count(*) AS entries, sum(grid - positionOrder)::DOUBLE / count(*) AS mean_gain
    FROM results_wide
    WHERE driverRef IS NOT NULL
    GROUP BY ALL
)
