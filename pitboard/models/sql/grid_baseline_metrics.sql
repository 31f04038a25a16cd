-- uses: listed_entries
SELECT
    year, count(*) AS entries,
    avg(((grid <= 3) = (positionOrder <= 3))::INTEGER) AS podium_accuracy,
    coalesce(avg((positionOrder <= 3)::INTEGER) FILTER (grid <= 3), 0) AS podium_precision,
    coalesce(avg((grid <= 3)::INTEGER) FILTER (positionOrder <= 3), 0) AS podium_recall,
    avg(((grid <= 10) = (positionOrder <= 10))::INTEGER) AS points_accuracy,
    avg(abs(grid - positionOrder)) AS position_mae
FROM listed_entries
GROUP BY ALL
