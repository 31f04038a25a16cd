-- uses: circuit_entries
SELECT track_type, count(*) AS entries, nullif(corr(grid, positionOrder), 'nan'::DOUBLE) AS r
FROM circuit_entries
GROUP BY ALL
