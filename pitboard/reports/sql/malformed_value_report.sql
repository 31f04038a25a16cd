-- uses: missing_markers
WITH cells(table_name, row_id, column_name, raw_value, form) AS (
    SELECT 'results', resultId, 'position', position, 'int' FROM results
    UNION ALL SELECT 'results', resultId, 'milliseconds', milliseconds, 'int' FROM results
    UNION ALL SELECT 'results', resultId, 'fastestLap', fastestLap, 'int' FROM results
    UNION ALL SELECT 'results', resultId, 'rank', rank, 'int' FROM results
    UNION ALL SELECT 'results', resultId, 'fastestLapTime', fastestLapTime, 'lap' FROM results
    UNION ALL SELECT 'results', resultId, 'fastestLapSpeed', fastestLapSpeed, 'number' FROM results
    UNION ALL SELECT 'races', raceId, 'date', date, 'date' FROM races
    UNION ALL SELECT 'races', raceId, 'time', time, 'clock' FROM races
    UNION ALL SELECT 'drivers', driverId, 'number', number, 'int' FROM drivers
    UNION ALL SELECT 'drivers', driverId, 'dob', dob, 'date' FROM drivers
    UNION ALL SELECT 'circuits', circuitId, 'alt', alt, 'number' FROM circuits
)
SELECT table_name, row_id, column_name, raw_value
FROM cells
WHERE raw_value NOT IN (FROM missing_markers) AND NOT CASE form
    WHEN 'int' THEN regexp_full_match(raw_value, '-?\d{1,9}(\.0)?')
    WHEN 'number' THEN regexp_full_match(raw_value, '-?(inf|\d+(\.\d+)?)')
    WHEN 'lap' THEN regexp_full_match(raw_value, '\d{1,2}:[0-5]\d\.\d{3}')
    WHEN 'clock' THEN regexp_full_match(raw_value, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    WHEN 'date' THEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d')
        AND TRY_CAST(raw_value AS DATE) IS NOT NULL
END
