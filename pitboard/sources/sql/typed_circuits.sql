-- uses: missing_markers
SELECT
    circuitId,
    CASE WHEN circuitRef NOT IN (FROM missing_markers) THEN circuitRef END AS circuitRef,
    CASE WHEN name NOT IN (FROM missing_markers) THEN name END AS circuit_name,
    CASE WHEN location NOT IN (FROM missing_markers) THEN location END AS location,
    CASE WHEN country NOT IN (FROM missing_markers) THEN country END AS country,
    lat, lng,
    TRY_CAST(regexp_extract(alt, '^-?(inf|\d+(\.\d+)?)$') AS DOUBLE) AS alt
FROM circuits
