-- uses: feature_cells
WITH names AS (
    SELECT unnest([
        'grid', 'driver_form', 'driver_track_history', 'team_form', 'team_history',
        'circuit_passability', 'driver_points_pre_race', 'driver_pos_pre_race', 'positionOrder'
    ]) AS name
), measured AS (
    SELECT
        a.column_name AS feature_a, b.column_name AS feature_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value)
        END AS r
    FROM feature_cells a
    JOIN feature_cells b USING (split, resultId)
    WHERE split = 'train'
    GROUP BY ALL
)
SELECT a.name AS feature_a, b.name AS feature_b, coalesce(n, 0) AS n, r
FROM names a
JOIN names b ON a.name < b.name
LEFT JOIN measured m ON m.feature_a = a.name AND m.feature_b = b.name
