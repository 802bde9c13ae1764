"""Calendar arithmetic on epoch seconds."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
# The first and the last epoch second of the years 1 to 9999.
VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def is_epoch(text: Column) -> Column:
    """Check whether text is 1 to 10 ASCII digits, which excludes signs, dates and epoch milliseconds."""
    return text.rlike(r"\A[0-9]{1,10}\z")


def parse_epoch(text: Column) -> Column:
    """Parse a string as epoch seconds, returning null if it is invalid."""
    return F.when(is_epoch(text), text.try_cast("long"))


def to_epoch_seconds(
    number: Column, valid_range: tuple[int, int] = VALID_EPOCH_RANGE
) -> Column:
    """Cast a whole number within `valid_range` to epoch seconds; return null otherwise."""
    return F.when(
        number.between(*valid_range) & (number == F.rint(number)),
        number.try_cast("long"),
    )


def epoch_to_date(epoch: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch / SECONDS_PER_DAY).try_cast("int"))


def month_of(epoch: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(epoch_to_date(epoch), "month")


def period_start_date(epoch: Column, days: int) -> Column:
    """Return the start date of the tumbling window of `days` days that contains `epoch`."""
    return epoch_to_date(epoch - F.pmod(epoch, F.lit(days * SECONDS_PER_DAY)))


def month_label(epoch: Column) -> Column:
    """Format epoch seconds as yyyy-MM, e.g. 2015-03."""
    return F.substring(epoch_to_date(epoch).cast("string"), 1, 7)


def hour_of_day(epoch: Column) -> Column:
    """Return the hour of the day, 0 to 23."""
    return F.pmod(F.floor(epoch / SECONDS_PER_HOUR), F.lit(24))


def weekday_number(day: Column) -> Column:
    """Return the ISO weekday, from 1 for Monday to 7 for Sunday."""
    return (F.weekday(day) + 1).cast("long")


def weekday_name(number: Column) -> Column:
    return F.try_element_at(F.lit(list(WEEKDAYS)), number.cast("int"))


def time_text(epoch: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss, e.g. 2015-03-02 07:05:09."""
    minute = F.pmod(F.floor(epoch / 60), F.lit(60))
    second = F.pmod(epoch, F.lit(60))
    time_parts = [
        F.lpad(part.cast("string"), 2, "0")
        for part in (hour_of_day(epoch), minute, second)
    ]
    return F.concat(
        epoch_to_date(epoch).cast("string"), F.lit(" "), F.concat_ws(":", *time_parts)
    )


def to_local_epoch(epoch: Column, zone: str) -> Column:
    """Shift epoch seconds so that the other functions in this module return local time in `zone`."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch), zone))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two timestamps, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def day_start(day: date) -> int:
    """Return the start of the day in UTC as epoch seconds."""
    return calendar.timegm(day.timetuple())


def day_span(day: date) -> tuple[int, int]:
    """Return the first and last epoch second of a day."""
    return day_start(day), day_start(day) + SECONDS_PER_DAY - 1


def month_epoch_range(month: date) -> tuple[int, int]:
    """Return the first and last epoch second of the month containing the given date."""
    month_start = day_start(month.replace(day=1))
    return (
        month_start,
        month_start
        + calendar.monthrange(month.year, month.month)[1] * SECONDS_PER_DAY
        - 1,
    )
