"""Date parsing and arithmetic independent of the session time zone and parser policy."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampType

from epilake.functions.numbers import truncating_divide

# Plausible range for reported dates.
FIRST_PLAUSIBLE_DAY = date(2019, 1, 1)
LAST_PLAUSIBLE_DAY = date(2024, 12, 31)

# Epoch for spreadsheet serial dates.
SERIAL_ORIGIN = date(1899, 12, 30)

# Date formats used by the sources, in the order they are tried.
DATE_FORMATS = ("YYYY-MM-DD", "YYYY-MM-DD HH:MM:SS", "YYYY/MM/DD", "YYYYMMDD")

# Thresholds for detecting epoch nanoseconds, milliseconds and seconds: (minimum value, ticks per second).
EPOCH_UNITS = ((10**18, 10**9), (10**12, 10**3), (10**9, 1))

SECONDS_PER_DAY = 86_400

_YEAR = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_FORMAT_FIELDS = {
    "HH:MM:SS": _TIME_PATTERN,
    "YYYY": f"(?<y>{_YEAR})",
    "MM": "(?<m>[0-9]{2})",
    "DD": "(?<d>[0-9]{2})",
}
_LAST_UNIX_DAY = (date.max - date(1970, 1, 1)).days
_UNIX_ORIGIN = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def iso_day(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if invalid."""
    return F.when(
        text.rlike(rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date")
    )


def parse_date_lenient(text: Column) -> Column:
    """Parse a date like ``iso_day``, but allow surrounding spaces, unpadded months and days, and a time of day."""
    date_str = F.regexp_extract(
        text, rf"^ *({_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}})(?: {_TIME_PATTERN})? *\z", 1
    )
    return F.when(date_str != "", date_str.try_cast("date"))


def parse_serial_date(text: Column) -> Column:
    """Parse a spreadsheet serial date, dropping the fractional part (time of day)."""
    serial_days = F.regexp_extract(text, r"^ *0*([0-9]{1,7})(?:\.[0-9]+)? *\z", 1)
    return F.when(
        serial_days != "", F.date_add(F.lit(SERIAL_ORIGIN), serial_days.try_cast("int"))
    )


def is_plausible_date(
    day: Column, first: date = FIRST_PLAUSIBLE_DAY, last: date = LAST_PLAUSIBLE_DAY
) -> Column:
    """Check whether a date is between ``first`` and ``last``, inclusive."""
    return day.between(F.lit(first), F.lit(last))


def repair_date(
    text: Column, first: date = FIRST_PLAUSIBLE_DAY, last: date = LAST_PLAUSIBLE_DAY
) -> Column:
    """Normalise a loosely formatted or serial date to an ISO string, or null if unparseable or out of range."""
    parsed_date = F.coalesce(parse_date_lenient(text), parse_serial_date(text))
    return F.when(
        is_plausible_date(parsed_date, first, last), parsed_date.cast("string")
    )


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse the entire string as a date, using a format made of YYYY, MM, DD, HH:MM:SS and literal characters."""
    parts = re.split(f"({'|'.join(_FORMAT_FIELDS)})", date_format)
    if any(parts.count(field) != 1 for field in ("YYYY", "MM", "DD")):
        raise ValueError(
            f"A date format needs YYYY, MM and DD once each: {date_format!r}"
        )
    pattern = (
        "^"
        + "".join(_FORMAT_FIELDS.get(part, re.escape(part)) for part in parts)
        + r"\z"
    )
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "${y}-${m}-${d}").try_cast("date"),
    )


def first_matching_format(
    text: Column, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Return a struct of ``date`` and ``matched_format`` for the first format that yields a valid date, or null."""
    candidates = []
    for date_format in formats:
        parsed = parse_date_with_format(text, date_format)
        candidates.append(
            F.when(
                parsed.isNotNull(),
                F.struct(
                    parsed.alias("date"), F.lit(date_format).alias("matched_format")
                ),
            )
        )
    return F.coalesce(*candidates)


def epoch_day(number: Column) -> Column:
    """Convert an epoch value to a UTC date, inferring the unit by magnitude. Values below 10**9 parse as YYYYMMDD."""
    parsed_date = parse_date_with_format(number.cast("string"), "YYYYMMDD")
    for threshold, ticks_per_second in reversed(EPOCH_UNITS):
        unix_day = truncating_divide(number, F.lit(ticks_per_second * SECONDS_PER_DAY))
        epoch_date = F.when(
            unix_day <= _LAST_UNIX_DAY, F.date_from_unix_date(unix_day.cast("int"))
        )
        parsed_date = F.when(number >= threshold, epoch_date).otherwise(parsed_date)
    return parsed_date


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.weekday(day))


def micros_since_1970(moment: Column, stored_as: DataType) -> Column:
    """Return microseconds since the Unix epoch, treating dates as midnight and TIMESTAMP_NTZ values as UTC."""
    if isinstance(stored_as, DateType):
        return F.unix_date(moment) * (SECONDS_PER_DAY * 1_000_000)
    if isinstance(stored_as, TimestampType):
        return F.unix_micros(moment)
    return ((moment - F.expr(_UNIX_ORIGIN)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return F.expr(_UNIX_ORIGIN) + seconds.cast("interval second")
