-- uses: missing_markers
SELECT
    driverId,
    CASE WHEN driverRef NOT IN (FROM missing_markers) THEN driverRef END AS driverRef,
    TRY_CAST(regexp_extract(number, '^(-?\d{1,9})(\.0)?$', 1) AS INTEGER) AS number,
    CASE WHEN code NOT IN (FROM missing_markers) THEN code END AS code,
    CASE WHEN forename NOT IN (FROM missing_markers) THEN forename END AS forename,
    CASE WHEN surname NOT IN (FROM missing_markers) THEN surname END AS surname,
    TRY_CAST(regexp_extract(dob, '^\d{4}-\d\d-\d\d$') AS DATE) AS dob,
    CASE WHEN nationality NOT IN (FROM missing_markers) THEN nationality END AS nationality
FROM drivers
