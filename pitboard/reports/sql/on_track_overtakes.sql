WITH places AS (
    SELECT raceId, driverId, lap, min(position) AS place FROM lap_times GROUP BY ALL
), moves AS (
    SELECT
        n.raceId, n.lap, p.place AS before, n.place AS after,
        EXISTS (
            FROM pit_stops s
            WHERE s.raceId = n.raceId AND s.driverId = n.driverId AND s.lap IN (p.lap, n.lap)
        ) AS near_stop
    FROM places n
    JOIN places p ON p.raceId = n.raceId AND p.driverId = n.driverId AND p.lap = n.lap - 1
), passes AS (
    SELECT raceId, a.near_stop OR b.near_stop AS near_stop
    FROM moves a
    JOIN moves b USING (raceId, lap)
    WHERE a.before > b.before AND a.after < b.after
)
SELECT
    raceId, year, circuitId,
    count(*) FILTER (NOT near_stop) AS track_passes, count(*) FILTER (near_stop) AS pit_passes,
    raceId IN (SELECT raceId FROM pit_stops) AS has_pit_data
FROM races
LEFT JOIN passes USING (raceId)
WHERE raceId IN (SELECT raceId FROM lap_times)
GROUP BY raceId, year, circuitId
