WITH source_keys(target, join_key) AS (
    SELECT 'races', [raceId] FROM results
    UNION ALL SELECT 'drivers', [driverId] FROM results
    UNION ALL SELECT 'constructors', [constructorId] FROM results
    UNION ALL SELECT 'statuses', [statusId] FROM results
    UNION ALL SELECT 'driver_standings', [raceId, driverId] FROM results
    UNION ALL SELECT 'constructor_standings', [raceId, constructorId] FROM results
    UNION ALL SELECT 'qualifying', [raceId, driverId, constructorId] FROM results
    UNION ALL SELECT 'circuits', [circuitId] FROM races
), target_keys(target, join_key) AS (
    SELECT 'races', [raceId] FROM races
    UNION ALL SELECT 'drivers', [driverId] FROM drivers
    UNION ALL SELECT 'constructors', [constructorId] FROM constructors
    UNION ALL SELECT 'statuses', [statusId] FROM statuses
    UNION ALL SELECT 'driver_standings', [raceId, driverId] FROM driver_standings
    UNION ALL SELECT 'constructor_standings', [raceId, constructorId] FROM constructor_standings
    UNION ALL SELECT 'qualifying', [raceId, driverId, constructorId] FROM qualifying
    UNION ALL SELECT 'circuits', [circuitId] FROM circuits
), partners AS (
    SELECT target, join_key, count(*) AS n FROM target_keys GROUP BY ALL
), matches AS (
    SELECT target, coalesce(n, 0) AS n FROM source_keys LEFT JOIN partners USING (target, join_key)
)
SELECT
    t.target,
    (SELECT count(*) FROM matches m WHERE m.target = t.target) AS source_rows,
    (SELECT count(*) FROM matches m WHERE m.target = t.target AND n = 0) AS unmatched_rows,
    (SELECT count(*) FROM matches m WHERE m.target = t.target AND n > 1) AS ambiguous_rows,
    (SELECT count(*) FROM partners p WHERE p.target = t.target AND n > 1) AS repeated_keys
FROM unnest([
    'races', 'drivers', 'constructors', 'statuses',
    'driver_standings', 'constructor_standings', 'qualifying', 'circuits'
]) t(target)
