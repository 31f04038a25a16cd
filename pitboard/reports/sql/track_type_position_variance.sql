-- uses: circuit_entries
SELECT
    track_type, count(*) AS entries,
    avg(grid - positionOrder) AS mean_gain, var_samp(grid - positionOrder) AS variance
FROM circuit_entries
GROUP BY ALL
