-- One row per modeling row and numeric column.
-- uses: history_features
UNPIVOT (
    SELECT split, resultId, COLUMNS(
        * EXCLUDE (split, resultId, year, round, race_name, driverRef, constructor_name)
    )::DOUBLE
    FROM history_features
) ON COLUMNS(* EXCLUDE (split, resultId)) INTO NAME column_name VALUE value
