"""UTC time arithmetic. It works on epoch offsets, so the session's time zone plays no part."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_DAY = 24
MINUTES_PER_DAY = 1440
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

TimeLike = datetime | date | str


def as_utc(moment: TimeLike) -> datetime:
    """Read a time argument. ISO text is accepted, and a time without a zone is UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def as_date(day: date | str) -> date:
    """Read a date argument; text that is not a real ISO date raises ValueError."""
    return date.fromisoformat(day) if isinstance(day, str) else as_utc(day).date()


def floor_datetime(moment: TimeLike, width: timedelta) -> datetime:
    return EPOCH + (as_utc(moment) - EPOCH) // width * width


def validate_time_range(start: TimeLike | None, end: TimeLike | None) -> None:
    if start is not None and end is not None and as_utc(end) < as_utc(start):
        raise ValueError(f"the end {end} lies before the start {start}")


def to_time_slot(ts: Column | str, width: timedelta) -> Column:
    """Number of whole `width` intervals between the epoch and a time."""
    return F.floor(F.unix_seconds(ts) / (width // SECOND))


def slot_start(slot: Column, width: timedelta) -> Column:
    return F.timestamp_seconds(slot * (width // SECOND))


def floor_timestamp(ts: Column | str, width: timedelta) -> Column:
    return slot_start(to_time_slot(ts, width), width)


def shift(ts: Column | str, delta: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + delta // MICROSECOND)


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / (SECOND // MICROSECOND)


def to_utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(to_time_slot(ts, DAY).cast("int"))


def to_utc_month(ts: Column | str) -> Column:
    return F.trunc(to_utc_date(ts), "month")


def start_of_day(day: Column | str) -> Column:
    """The instant at which a date starts."""
    return slot_start(F.unix_date(day).cast("long"), DAY)


def hour_of_day(ts: Column | str) -> Column:
    return F.pmod(to_time_slot(ts, HOUR), HOURS_PER_DAY).cast("int")


def minute_of_day(ts: Column | str) -> Column:
    return F.pmod(to_time_slot(ts, MINUTE), MINUTES_PER_DAY).cast("int")


def format_minute_of_day(minute: Column) -> Column:
    """A minute of day as `HH:MM`."""
    label = F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)
    return F.when(minute.isNotNull(), label)


def format_time(ts: Column | str) -> Column:
    """`yyyy-MM-dd HH:mm:ss`, with six fraction digits only when the fraction is not zero."""
    wall_clock = F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    micros = F.pmod(F.unix_micros(ts), SECOND // MICROSECOND)
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.concat(
        wall_clock.cast("string"), F.when(micros > 0, fraction).otherwise("")
    )


def parse_time(text: Column) -> Column:
    """An ISO date and time, in UTC unless it names an offset; null when unreadable."""
    stamp = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    with_zone = F.when(text.rlike(stamp + r"\z"), F.concat(text, F.lit("Z"))).when(
        text.rlike(stamp + r"(Z|[+-]\d\d(:?\d\d)?)\z"), text
    )
    return with_zone.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """An ISO date; null when unreadable."""
    return F.when(text.rlike(r"^\d{4}-\d\d-\d\d"), text).try_cast("date")
