-- uses: listed_entries
SELECT
    resultId, raceId, driverId,
    coalesce(
        list_sum([earlier[i] * pow(0.7, len(earlier) - i) FOR i IN range(1, len(earlier) + 1)])
        / list_sum([pow(0.7, age) FOR age IN range(len(earlier))]),
        15
    ) AS driver_form
FROM (
    SELECT *, list(positionOrder) OVER (
        PARTITION BY driverId ORDER BY year, round, positionOrder, resultId
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM listed_entries
)
