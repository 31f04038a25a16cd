-- uses: profiled_values
SELECT
    column_name, count(value) AS n, avg(value) AS mean,
    CASE WHEN column_name NOT IN ('dob', 'date') THEN stddev_samp(value) END AS stddev,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75,
    max(value) AS max_value
FROM unnest(['laps', 'fastestLap', 'fastestLapTime', 'fastestLapSpeed', 'dob', 'date'])
    AS profiled(column_name)
LEFT JOIN profiled_values USING (column_name)
GROUP BY column_name
