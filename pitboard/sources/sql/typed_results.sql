-- uses: missing_markers
SELECT
    resultId, raceId, driverId, constructorId, grid,
    TRY_CAST(regexp_extract(position, '^(-?\d{1,9})(\.0)?$', 1) AS INTEGER) AS position,
    CASE WHEN positionText NOT IN (FROM missing_markers) THEN positionText END AS positionText,
    positionOrder, points, laps,
    TRY_CAST(regexp_extract(milliseconds, '^(-?\d{1,9})(\.0)?$', 1) AS BIGINT) AS milliseconds,
    TRY_CAST(regexp_extract(fastestLap, '^(-?\d{1,9})(\.0)?$', 1) AS INTEGER) AS fastestLap,
    TRY_CAST(regexp_extract(rank, '^(-?\d{1,9})(\.0)?$', 1) AS INTEGER) AS rank,
    CASE WHEN regexp_full_match(fastestLapTime, '\d{1,2}:[0-5]\d\.\d{3}') THEN
        TRY_CAST(split_part(fastestLapTime, ':', 1) AS BIGINT) * 60000
        + TRY_CAST(replace(split_part(fastestLapTime, ':', 2), '.', '') AS BIGINT)
    END AS fastest_lap_ms,
    TRY_CAST(regexp_extract(fastestLapSpeed, '^-?(inf|\d+(\.\d+)?)$') AS DOUBLE) AS fastestLapSpeed,
    statusId
FROM results
