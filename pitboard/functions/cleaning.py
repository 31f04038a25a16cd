"""Parse the raw strings of an export into typed values.

The entire string must match the expected pattern, without trimming. Missing-value markers and
malformed strings become null, so an invalid value never fails a job or drops a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that exports and spreadsheet tools write for a missing value. Case-sensitive.
MISSING_MARKERS = (
    "",
    "\\N",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INT_PATTERN = r"-?[0-9]{1,9}(\.0)?"
NUMBER_PATTERN = r"-?(inf|[0-9]+(\.[0-9]+)?)"
LAP_TIME_PATTERN = r"[0-9]{1,2}:[0-5][0-9]\.[0-9]{3}"
TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def clean_text(raw: Column) -> Column:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return F.when(~raw.isin(*MISSING_MARKERS), raw)


def parse_int(raw: Column) -> Column:
    """Parse ``7`` or ``7.0`` as an integer; exporters add ``.0`` in columns that contain nulls."""
    return _when_matches(
        raw, INT_PATTERN, F.substring_index(raw, ".", 1).try_cast("int")
    )


def parse_millis(raw: Column) -> Column:
    """Parse a duration that is already in milliseconds."""
    return parse_int(raw).cast("bigint")


def parse_number(raw: Column) -> Column:
    """Parse a plain decimal number or ``inf`` as a double."""
    return _when_matches(raw, NUMBER_PATTERN, raw.try_cast("double"))


def parse_lap_time(raw: Column) -> Column:
    """Parse ``m:ss.fff`` into milliseconds."""
    minutes = F.substring_index(raw, ":", 1).try_cast("bigint")
    seconds = minutes * 60 + _parse_digits(raw, -6, 2)
    return _when_matches(
        raw, LAP_TIME_PATTERN, seconds * 1000 + _parse_digits(raw, -3, 3)
    )


def parse_clock_time(raw: Column) -> Column:
    """Parse ``hh:mm:ss`` into milliseconds since midnight, independent of time zone."""
    seconds = (
        _parse_digits(raw, 1, 2) * 3600
        + _parse_digits(raw, 4, 2) * 60
        + _parse_digits(raw, 7, 2)
    )
    return _when_matches(raw, TIME_OF_DAY_PATTERN, seconds * 1000)


def parse_date(raw: Column) -> Column:
    """Parse ``yyyy-mm-dd`` as a date, returning null for invalid dates."""
    return _when_matches(raw, DATE_PATTERN, raw.try_cast("date"))


def parse_csv_field(raw: Column, data_type: str) -> Column:
    """Cast a CSV field to its column's declared type."""
    if data_type == "string":
        return raw
    if data_type == "double":
        return clean_text(raw).try_cast(data_type)
    without_fraction = F.regexp_replace(raw, r"\.0\z", "")
    return F.coalesce(raw.try_cast(data_type), without_fraction.try_cast(data_type))


def _when_matches(raw: Column, pattern: str, value: Column) -> Column:
    return F.when(raw.rlike(rf"\A(?:{pattern})\z"), value)


def _parse_digits(raw: Column, start: int, length: int) -> Column:
    return F.substring(raw, start, length).try_cast("bigint")
