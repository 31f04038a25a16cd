-- uses: listed_entries
SELECT
    CASE
        WHEN year <= 2013 THEN 'to_2013'
        WHEN year <= 2016 THEN '2014_2016'
        WHEN year <= 2021 THEN '2017_2021'
        ELSE 'from_2022'
    END AS era,
    count(DISTINCT raceId) AS num_races, count(*) AS entries,
    avg(fastestLapSpeed) FILTER (isfinite(fastestLapSpeed)) AS mean_speed, avg(DNF) AS dnf_rate
FROM listed_entries
GROUP BY ALL
