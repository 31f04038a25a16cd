-- The exact figures that the sketched driver counts estimate.
-- uses: results_wide
SELECT dimension, value, count(*) AS entries, count(DISTINCT driverId) AS num_drivers
FROM (
    SELECT 'nationality' AS dimension, driver_nationality AS value, driverId FROM results_wide
    UNION ALL
    SELECT 'status', status, driverId FROM results_wide
)
WHERE value IS NOT NULL
GROUP BY ALL
