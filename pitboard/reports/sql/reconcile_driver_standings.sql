-- uses: typed_results
WITH scores AS (
    SELECT raceId, driverId, points, position FROM typed_results
    QUALIFY resultId = max(resultId) OVER (PARTITION BY raceId, driverId, constructorId)
    UNION ALL
    SELECT raceId, driverId, points, NULL FROM sprint_results
    QUALIFY resultId = max(resultId) OVER (PARTITION BY raceId, driverId, constructorId)
), published AS (
    SELECT raceId, driverId, points AS standing_points, wins AS standing_wins FROM driver_standings
    QUALIFY driverStandingsId = max(driverStandingsId) OVER (PARTITION BY raceId, driverId)
), earned AS (
    SELECT
        k.raceId, k.driverId,
        coalesce(sum(points), 0) AS earned_points, count(*) FILTER (position = 1) AS earned_wins
    FROM (SELECT raceId, driverId FROM scores UNION SELECT raceId, driverId FROM published) k
    JOIN races r USING (raceId)
    LEFT JOIN (FROM scores JOIN races USING (raceId)) s
        ON s.driverId = k.driverId AND s.year = r.year AND s.round <= r.round
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN standing_points IS NULL THEN 'missing'
        WHEN earned_wins = standing_wins AND abs(earned_points - standing_points) < 0.001
            THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM earned
LEFT JOIN published USING (raceId, driverId)
