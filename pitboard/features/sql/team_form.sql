-- uses: team_races
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY constructorId ORDER BY raceId) AS n FROM team_races
)
SELECT
    a.constructorId, a.raceId, a.cars, a.mean_finish,
    coalesce(sum(b.mean_finish * pow(0.7, a.n - b.n)) / sum(pow(0.7, a.n - b.n)), 15) AS team_form
FROM numbered a
LEFT JOIN numbered b ON a.constructorId = b.constructorId AND b.n < a.n
GROUP BY ALL
