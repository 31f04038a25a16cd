-- uses: missing_markers
SELECT statusId, CASE WHEN status NOT IN (FROM missing_markers) THEN status END AS status
FROM statuses
