"""UTC calendar fields, derived from epoch seconds so that they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Reader and writer options that round-trip timestamps losslessly through JSON or CSV.
ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return F.pmod(time_bucket(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(utc_date(timestamp))


def weekend_flag(weekday: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for any other day or null."""
    return F.when(weekday.isin(1, 7), 1).otherwise(0)


def calendar_features(timestamp: Column | str) -> list[Column]:
    """Return the `day_of_week` and `is_weekend` columns."""
    weekday = day_of_week(timestamp)
    return [weekday.alias("day_of_week"), weekend_flag(weekday).alias("is_weekend")]


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as `yyyyMMdd_HHmmss` in UTC, for file names and status lines."""
    day = utc_date(timestamp)
    second_of_hour = F.pmod(F.unix_seconds(timestamp), SECONDS_PER_HOUR)
    fields = (
        F.year(day),
        F.month(day),
        F.day(day),
        utc_hour(timestamp),
        F.floor(second_of_hour / 60),
        second_of_hour % 60,
    )
    return F.when(
        day.isNotNull(), F.format_string("%04d%02d%02d_%02d%02d%02d", *fields)
    )
