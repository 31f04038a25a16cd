-- uses: lap_kernels
SELECT i::INTEGER AS i, x, if(f < 1e-12, 0, f) AS density
FROM (
    SELECT i, x, sum(exp(-pow((x - v) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS f
    FROM (SELECT *, a + i * (b - a) / 500 AS x FROM lap_kernels, range(500) t(i))
    GROUP BY ALL
)
