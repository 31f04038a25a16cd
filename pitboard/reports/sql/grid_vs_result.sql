-- uses: circuit_entries
SELECT
    track_type, grid, count(*) AS entries, avg(positionOrder) AS mean_finish,
    avg((positionOrder <= 3)::INTEGER) AS podium_rate
FROM circuit_entries
GROUP BY ALL
