-- uses: profiled_values
WITH days AS (
    SELECT value FROM profiled_values WHERE column_name = 'dob'
), bins AS (
    SELECT
        unnest(range(10))::INTEGER AS bin,
        min(value) - if(min(value) = max(value), 0.5, 0) AS a,
        max(value) + if(min(value) = max(value), 0.5, 0) AS b
    FROM days
    HAVING count(*) > 0
)
SELECT
    bin, a + bin * (b - a) / 10 AS lo, a + (bin + 1) * (b - a) / 10 AS hi,
    (
        SELECT count(*) FROM days
        WHERE (value - a) * 10 >= bin * (b - a)
            AND ((value - a) * 10 < (bin + 1) * (b - a) OR bin = 9)
    ) AS entries
FROM bins
