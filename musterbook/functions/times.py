"""Date, time and timestamp expressions. Arguments are column names; invalid input returns null.

All values are treated as GMT, regardless of the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

MINUTES_PER_DAY = 24 * 60
SECONDS_PER_DAY = MINUTES_PER_DAY * 60

# Formats used in exports and reports: 2025/06/14, 2025/05/02 18:04:31 and 7:30 AM.
_DATE_PATTERN = r"(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIME_PATTERN = r"(?:0?[1-9]|1[0-2]):[0-5]?[0-9]\s+[AaPp][Mm]"
TIMESTAMP_FORMAT = "%Y/%m/%d %H:%M:%S"


def parse_date(name: str) -> Column:
    """Parse a valid date in strict ``yyyy/MM/dd`` format."""
    return expr(
        rf"IF({name} RLIKE r'\A{_DATE_PATTERN}\z', try_cast(replace({name}, '/', '-') AS date), NULL)"
    )


def parse_moment(name: str) -> Column:
    """Parse a valid timestamp in strict ``yyyy/MM/dd HH:mm:ss`` format."""
    return expr(rf"""IF({name} RLIKE r'\A{_TIMESTAMP_PATTERN}\z',
            try_cast(replace({name}, '/', '-') || 'Z' AS timestamp_ltz), NULL)""")


def parse_clock(name: str) -> Column:
    """Parse a 12-hour time as minutes since midnight, ignoring zero-padding and AM/PM case."""
    return expr(rf"""IF({name} RLIKE r'\A{_TIME_PATTERN}\z',
            try_cast(substring_index({name}, ':', 1) AS int) % 12 * 60
                + try_cast(substr({name}, instr({name}, ':') + 1, 2) AS int)
                + IF(substr({name}, -2, 1) IN ('P', 'p'), 720, 0),
            NULL)""")


def format_date(name: str) -> Column:
    """Format a date as ``yyyy/MM/dd``."""
    return expr(f"replace(CAST({name} AS string), '-', '/')")


def format_clock(name: str) -> Column:
    """Format minutes since midnight as a zero-padded 12-hour time such as ``07:05 AM``."""
    return expr(
        f"""concat(
            lpad(CAST(({name} div 60 + 11) % 12 + 1 AS string), 2, '0'), ':',
            lpad(CAST({name} % 60 AS string), 2, '0'), IF({name} < 720, ' AM', ' PM'))"""
    )


def format_timestamp(timestamp: datetime) -> str:
    """Format a run timestamp for reports. Naive datetimes are assumed to be in GMT."""
    return (
        timestamp.astimezone(timezone.utc) if timestamp.tzinfo else timestamp
    ).strftime(TIMESTAMP_FORMAT)


def abs_time_diff_hours(start: str, end: str) -> Column:
    """Return the absolute time difference in hours, as shown on rosters: 10 PM to 2 AM is 20."""
    return expr(f"abs({end} - {start}) / 60")


def duration_minutes(start: str, end: str) -> Column:
    """Return elapsed minutes, wrapping at midnight: 10 PM to 2 AM is 240. Null for equal times."""
    return expr(f"nullif(pmod({end} - {start}, {MINUTES_PER_DAY}), 0)")


def to_epoch_minutes(date: str, minute_of_day: str) -> Column:
    """Convert a date and time of day to minutes since the Unix epoch."""
    return expr(f"unix_date({date}) * {MINUTES_PER_DAY}L + {minute_of_day}")


def epoch_minutes_to_timestamp(name: str) -> Column:
    """Convert minutes since the Unix epoch to a timestamp."""
    return expr(f"timestamp_seconds({name} * 60)")


def days_until(timestamp: str, date: str) -> Column:
    """Count calendar days from ``timestamp`` to ``date``; negative if ``date`` is earlier."""
    return expr(
        f"CAST(unix_date({date}) - floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS int)"
    )
