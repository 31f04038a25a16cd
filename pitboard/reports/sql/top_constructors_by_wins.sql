-- uses: results_wide
SELECT (row_number() OVER (ORDER BY wins DESC, constructorRef))::INTEGER AS place, *
FROM (
    SELECT constructorRef, count(*) AS wins
    FROM results_wide
    WHERE position = 1 AND constructorRef IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
