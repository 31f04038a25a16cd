-- uses: missing_markers
SELECT
    raceId, year, round, circuitId,
    CASE WHEN name NOT IN (FROM missing_markers) THEN name END AS race_name,
    TRY_CAST(regexp_extract(date, '^\d{4}-\d\d-\d\d$') AS DATE) AS race_date,
    CASE WHEN regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN
        epoch_ms(TRY_CAST('1970-01-01 ' || time AS TIMESTAMP))
    END AS start_ms,
    CASE
        WHEN year BETWEEN 2017 AND 2022 THEN 'train'
        WHEN year BETWEEN 2023 AND 2024 THEN 'test'
    END AS split
FROM races
