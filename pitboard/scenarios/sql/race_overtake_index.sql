-- uses: listed_entries, circuit_passability
SELECT
    race_name, resultId, year, round, circuitRef,
    coalesce(c.circuit_passability, 0) AS circuit_passability
FROM listed_entries
LEFT JOIN circuit_passability c USING (race_name)
WHERE split = 'test' AND race_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_name ORDER BY year, round, positionOrder, resultId) = 1
