-- uses: points_by_position, top_drivers_by_points
SELECT
    (row_number() OVER (ORDER BY driver_place, position, code))::INTEGER AS seq,
    driver_place, driverRef, code, position, points
FROM points_by_position
JOIN (
    SELECT driverRef, min(place) AS driver_place FROM top_drivers_by_points GROUP BY ALL
) USING (driverRef)
WHERE position BETWEEN 1 AND 10
