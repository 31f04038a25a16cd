-- uses: drivers_per_group
SELECT
    (row_number() OVER (ORDER BY num_drivers DESC, value))::INTEGER AS place,
    value AS nationality, num_drivers
FROM drivers_per_group
WHERE dimension = 'nationality'
QUALIFY place <= 20
