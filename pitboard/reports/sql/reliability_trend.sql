-- uses: listed_entries
SELECT year, constructor_name, count(*) AS entries, sum(DNF)::BIGINT AS dnfs, avg(DNF) AS dnf_rate
FROM listed_entries
WHERE constructor_name IS NOT NULL
GROUP BY ALL
