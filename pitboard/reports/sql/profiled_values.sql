-- uses: results_wide
FROM (
    UNPIVOT (
        SELECT
            laps::DOUBLE AS laps, fastestLap::DOUBLE AS fastestLap,
            fastest_lap_ms::DOUBLE AS fastestLapTime, fastestLapSpeed,
            (dob - DATE '1970-01-01')::DOUBLE AS dob,
            (race_date - DATE '1970-01-01')::DOUBLE AS date
        FROM results_wide
    ) ON COLUMNS(*) INTO NAME column_name VALUE value
)
WHERE isfinite(value)
