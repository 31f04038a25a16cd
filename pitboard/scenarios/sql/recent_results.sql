-- uses: listed_entries
SELECT
    driverRef,
    (row_number() OVER (
        PARTITION BY driverRef ORDER BY year, round, positionOrder, resultId
    ))::INTEGER AS seq,
    resultId, year::VARCHAR || ' ' || race_name AS race_label, positionOrder
FROM (
    FROM listed_entries
    WHERE split = 'test' AND driverRef IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY driverRef ORDER BY year DESC, round DESC, positionOrder DESC, resultId DESC
    ) <= 15
)
