-- uses: listed_entries
SELECT driverRef, race_name, count(*) AS entries, avg(positionOrder) AS driver_track_history
FROM listed_entries
WHERE split = 'train' AND driverRef IS NOT NULL AND race_name IS NOT NULL
GROUP BY ALL
