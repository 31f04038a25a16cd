-- uses: drivers_per_group
SELECT
    (row_number() OVER (ORDER BY num_drivers DESC, value))::INTEGER AS place,
    value AS status, num_drivers
FROM drivers_per_group
WHERE dimension = 'status'
QUALIFY place <= 20
