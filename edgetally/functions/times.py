"""UTC date and time helpers, computed from epoch offsets to be independent of the session time zone."""

from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    make_date,
    nullif,
    pmod,
    regexp_replace,
    rpad,
    sequence,
    split,
    timestamp_micros,
    timestamp_seconds,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    weekofyear,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS

# ISO 8601 in extended or basic format: a calendar or week date, then optionally a time and a UTC offset.
_ISO_8601 = (
    r"^(?<year>\d{4})(?<dash>-?)"
    r"(?:(?<month>\d\d)\k<dash>(?<day>\d\d)|W(?<week>\d\d)(?:\k<dash>(?<weekday>[1-7]))?)"
    r"(?:[Tt ](?<hour>\d\d)"
    r"(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>[0-5]\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?:Z|(?<sign>[+-])(?<offsetHour>[01]\d|2[0-3])(?::?(?<offsetMinute>[0-5]\d))?)?)?\z"
)
_ISO_FIELDS = "year month day week weekday hour minute second fraction sign offsetHour offsetMinute".split()

# The only timestamp format that the analytics service emits.
_SERVICE_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def format_folder_timestamp(moment: datetime) -> str:
    """Format a datetime as a folder name that sorts chronologically, such as ``20240131-000000``."""
    return f"{as_utc(moment):%Y%m%d-%H%M%S}"


def to_timestamp_column(moment: datetime | Column) -> Column:
    return moment if isinstance(moment, Column) else lit(as_utc(moment))


def epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(ts) / HOUR_SECONDS)


def hour_start(ts: Column | str) -> Column:
    return timestamp_seconds(epoch_hour(ts) * HOUR_SECONDS)


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(ts) / DAY_SECONDS).cast("int"))


def utc_month(ts: Column | str) -> Column:
    return trunc(utc_day(ts), "month")


def day_start(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    return timestamp_micros(unix_micros(ts) + lit(hours).cast("bigint") * HOUR_MICROS)


def micros_between(since: Column | str, until: Column | str) -> Column:
    return unix_micros(until) - unix_micros(since)


def hours_between(since: Column | str, until: Column | str) -> Column:
    """Return the duration of a time window in hours, rounded down."""
    return floor(micros_between(since, until) / HOUR_MICROS)


def is_whole_hour(ts: Column | str) -> Column:
    return unix_micros(ts) % HOUR_MICROS == 0


def hour_sequence(since: Column | str, until: Column | str) -> Column:
    """Return the start of every hour in the hour-aligned window ``[since, until)``, or null if it is empty."""
    first_hour = epoch_hour(since)
    last_hour = epoch_hour(until) - 1
    epoch_hours = when(first_hour <= last_hour, sequence(first_hour, last_hour))
    return transform(epoch_hours, lambda hour: timestamp_seconds(hour * HOUR_SECONDS))


def parse_service_time(text: Column) -> Column:
    """Parse a timestamp such as ``2024-01-30T10:00:00Z``. Return null for other formats or invalid values."""
    return when(text.rlike(_SERVICE_TIME), text.try_cast("timestamp"))


def format_service_time(ts: Column) -> Column:
    second_of_day = pmod(unix_seconds(ts), DAY_SECONDS)
    time_parts = (
        floor(second_of_day / HOUR_SECONDS),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return format_string("%sT%02d:%02d:%02dZ", utc_day(ts).cast("string"), *time_parts)


@cache
def parse_iso_8601(column: str) -> Column:
    """Parse an ISO 8601 date (as midnight) or datetime (UTC unless it has an offset). Return null if invalid.

    A plain cast is not enough: it accepts strings such as ``2024`` or ``2024-1-5``, rejects the basic and week
    formats, and interprets a time without an offset in the session time zone.
    """
    text = col(column)
    template = "|".join(f"${{{name}}}" for name in _ISO_FIELDS)
    fields = when(
        text.rlike(_ISO_8601), split(regexp_replace(text, _ISO_8601, template), r"\|")
    )
    # Bind the fields to a lambda variable so that the regex is not re-evaluated for every field reference.
    return transform(array(fields), _timestamp_from_fields)[0]


def _timestamp_from_fields(fields: Column) -> Column:
    def get_str(name: str) -> Column:
        return fields[_ISO_FIELDS.index(name)]

    def get_int(name: str, default: int = 0) -> Column:
        return coalesce(get_str(name).try_cast("int"), lit(default))

    year = nullif(get_int("year"), lit(0))
    week = get_int("week")
    calendar_date = concat_ws(
        "-", get_str("year"), get_str("month"), get_str("day")
    ).try_cast("date")
    january_4 = make_date(year, lit(1), lit(4))
    day_offset = (week - 1) * 7 + get_int("weekday", 1) - 1 - weekday(january_4)
    week_date = date_add(january_4, day_offset)
    date = when(weekofyear(week_date) == week, week_date).when(
        year.isNotNull(), calendar_date
    )

    offset = (get_int("offsetHour") * 60 + get_int("offsetMinute")) * when(
        get_str("sign") == "-", -1
    ).otherwise(1)
    minutes = (get_int("hour") * 60 + get_int("minute") - offset).cast("bigint")
    micros = get_int("second") * 1_000_000 + rpad(get_str("fraction"), 6, "0").cast(
        "int"
    )
    ts = timestamp_micros(
        unix_micros(day_start(date)) + minutes * MINUTE_MICROS + micros
    )
    return when((get_int("hour") < 24) & (get_int("minute") < 60), ts)
