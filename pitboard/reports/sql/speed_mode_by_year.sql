-- uses: speed_kernels
SELECT year, n AS entries, min(x) AS mode_speed, arg_min(f, x) AS peak_density
FROM (
    SELECT year, n, i, x, sum(exp(-pow((x - v) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS f
    FROM (SELECT *, a + i * (b - a) / 999 AS x FROM speed_kernels, range(1000) t(i))
    GROUP BY year, n, i, x
    QUALIFY f >= max(f) OVER (PARTITION BY year) * (1 - 1e-10)
)
GROUP BY ALL
