-- uses: missing_markers
SELECT
    constructorId,
    CASE WHEN constructorRef NOT IN (FROM missing_markers) THEN constructorRef END
        AS constructorRef,
    CASE WHEN name NOT IN (FROM missing_markers) THEN name END AS constructor_name,
    CASE WHEN nationality NOT IN (FROM missing_markers) THEN nationality END
        AS constructor_nationality
FROM constructors
