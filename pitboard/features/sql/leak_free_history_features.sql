-- uses: listed_entries
SELECT
    resultId,
    coalesce(avg(grid - positionOrder) FILTER (race_name IS NOT NULL) OVER (
        PARTITION BY race_name ORDER BY turn RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS circuit_passability,
    coalesce(avg(positionOrder) FILTER (race_name IS NOT NULL AND driverRef IS NOT NULL) OVER (
        PARTITION BY driverRef, race_name
        ORDER BY turn RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 12) AS driver_track_history,
    coalesce(avg(positionOrder) FILTER (constructor_name IS NOT NULL) OVER (
        PARTITION BY constructor_name
        ORDER BY turn RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 12) AS team_history
FROM (SELECT *, dense_rank() OVER (ORDER BY year, round) AS turn FROM listed_entries)
