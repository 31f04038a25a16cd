-- uses: fastest_lap_timeline
SELECT fastestLap AS lap, count(*) AS entries, count(*) / sum(count(*)) OVER () AS density
FROM fastest_lap_timeline
WHERE fastestLap IS NOT NULL
GROUP BY fastestLap
