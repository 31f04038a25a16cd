-- uses: listed_entries
SELECT
    driverId, count(*) AS entries, max(year) AS last_year,
    sum(positionOrder * pow(0.7, age)) / sum(pow(0.7, age)) AS next_form
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY driverId ORDER BY year DESC, round DESC, positionOrder DESC, resultId DESC
    ) - 1 AS age
    FROM listed_entries
)
GROUP BY ALL
