-- uses: results_wide
SELECT (row_number() OVER (ORDER BY wins DESC, driverRef))::INTEGER AS place, *
FROM (
    SELECT driverRef, count(*) AS wins
    FROM results_wide
    WHERE position = 1 AND driverRef IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 20
