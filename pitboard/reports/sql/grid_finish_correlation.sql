-- uses: circuit_entries
SELECT circuitRef, count(*) AS entries, nullif(corr(grid, positionOrder), 'nan'::DOUBLE) AS r
FROM circuit_entries
WHERE circuitRef IS NOT NULL
GROUP BY ALL
