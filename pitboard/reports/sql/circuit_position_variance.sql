-- uses: circuit_entries
SELECT
    circuitRef, count(*) AS entries,
    avg(grid - positionOrder) AS mean_gain, var_samp(grid - positionOrder) AS variance
FROM circuit_entries
WHERE circuitRef IS NOT NULL
GROUP BY ALL
