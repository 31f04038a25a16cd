-- uses: listed_entries
SELECT
    resultId, top3,
    (ntile(5) OVER (ORDER BY year, round, positionOrder, resultId))::INTEGER AS position_fold,
    (ntile(3) OVER (PARTITION BY top3 ORDER BY year, round, positionOrder, resultId))::INTEGER
        AS podium_fold
FROM (SELECT *, (positionOrder <= 3)::INTEGER AS top3 FROM listed_entries WHERE split = 'train')
