-- Every fastest-lap number with the count, range and bandwidth of them all.
-- uses: fastest_lap_timeline
SELECT
    fastestLap::DOUBLE AS v, count(*) OVER () AS n,
    min(fastestLap) OVER () AS a, max(fastestLap) OVER () AS b,
    stddev_samp(fastestLap) OVER () * pow(count(*) OVER (), -0.2) AS h
FROM fastest_lap_timeline
WHERE fastestLap IS NOT NULL
QUALIFY a < b
