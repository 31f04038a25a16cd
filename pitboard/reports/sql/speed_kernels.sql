-- Every finite speed with the count, range and bandwidth of its season.
-- uses: listed_entries
SELECT
    year, fastestLapSpeed AS v, count(*) OVER w AS n,
    min(fastestLapSpeed) OVER w AS a, max(fastestLapSpeed) OVER w AS b,
    stddev_samp(fastestLapSpeed) OVER w * pow(count(*) OVER w, -0.2) AS h
FROM listed_entries
WHERE isfinite(fastestLapSpeed)
WINDOW w AS (PARTITION BY year)
QUALIFY a < b
