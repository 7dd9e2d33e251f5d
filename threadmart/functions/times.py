"""Date and time arithmetic in UTC, independent of the session time zone.

Spark's ``to_date``, ``hour`` and interval arithmetic all use the session time zone, so these helpers
operate on epoch microseconds instead.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# Minimum and maximum epoch seconds for the years 1 to 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# ISO 8601 extended format with a UTC offset. Groups: date and time through minutes, seconds, offset.
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:[.,]\d+)?)?(Z|[+-]\d{2}(?::?\d{2})?)\z"
)
# ISO 8601 basic format (no separators), through minutes.
_ISO_BASIC_PATTERN = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal; ``moment`` must be timezone-aware."""
    return F.timestamp_micros(F.lit(to_micros(moment - EPOCH)))


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def now() -> datetime:
    return datetime.now(timezone.utc)


def format_compact_timestamp(moment: datetime) -> str:
    """The form in which batches and runs are named, such as '20250121T093500Z'."""
    return moment.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=epoch_micros)


def add_interval(moment: Column | str, duration: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(moment) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_number(moment: Column | str, duration: timedelta) -> Column:
    """Return the number of complete periods of ``duration`` between the epoch and ``moment``."""
    return floor_div(F.unix_micros(moment), to_micros(duration))


def period_start(period_index: Column, duration: timedelta) -> Column:
    return F.timestamp_micros(period_index.cast("long") * to_micros(duration))


def utc_day(moment: Column | str) -> Column:
    return F.date_from_unix_date(period_number(moment, timedelta(days=1)).cast("int"))


def utc_hour(moment: Column | str) -> Column:
    return F.pmod(period_number(moment, timedelta(hours=1)), F.lit(24))


def day_start(day: Column | str) -> Column:
    return period_start(F.unix_date(day), timedelta(days=1))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's ISO week."""
    return F.date_sub(day, F.weekday(day))


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def year_month(day: Column | str) -> Column:
    """Format a date as year and month, such as '2024-12'."""
    return F.substring_index(F.date_add(day, 0).cast("string"), "-", 2)


def iso_year(day: Column | str) -> Column:
    return F.year(F.date_add(week_start(day), 3))


def day_name(day: Column | str) -> Column:
    return F.element_at(F.lit(list(DAY_NAMES)), F.dayofweek(day))


def is_weekend(day: Column | str) -> Column:
    return F.coalesce(F.dayofweek(day).isin(1, 7), F.lit(False))


def date_range(start_date: Column, end_date: Column) -> Column:
    """Return an array of dates from ``start_date`` to ``end_date`` inclusive; null if the range is empty."""
    return F.when(start_date <= end_date, F.sequence(start_date, end_date))


def count_weekend_days(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the Saturdays and Sundays from ``start_date`` to ``end_date`` inclusive."""

    def count_before(day: Column) -> Column:
        days_since_epoch_monday = F.unix_date(day).cast("long") + EPOCH.weekday()
        return floor_div(days_since_epoch_monday, 7) * 2 + (
            F.pmod(days_since_epoch_monday, F.lit(7)) == 6
        ).cast("long")

    return count_before(F.date_add(end_date, 1)) - count_before(
        F.date_add(start_date, 0)
    )


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset; null for other formats and invalid dates."""
    text = F.regexp_replace(
        text, rf"{_ISO_BASIC_PATTERN}(\d{{2}})", "$1-$2-$3T$4:$5:$6"
    )
    text = F.regexp_replace(text, rf"{_ISO_BASIC_PATTERN}(?=[Z+-])", "$1-$2-$3T$4:$5")
    prefix, seconds, offset = (
        F.regexp_extract(text, ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    seconds = F.when(seconds == "", ":00").otherwise(F.translate(seconds, ",", "."))
    return F.when(prefix != "", F.concat(prefix, seconds, offset).try_cast("timestamp"))
