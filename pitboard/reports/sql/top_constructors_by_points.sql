-- uses: results_wide
SELECT (row_number() OVER (ORDER BY points DESC, constructorRef))::INTEGER AS place, *
FROM (
    SELECT constructorRef, sum(points) AS points
    FROM results_wide
    WHERE constructorRef IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
