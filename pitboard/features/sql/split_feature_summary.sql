-- uses: feature_cells
SELECT
    split, column_name, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, max(value) AS max_value
FROM feature_cells
GROUP BY ALL
