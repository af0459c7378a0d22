"""Times in UTC, whatever time zone the session is set to."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXTRACTED_AT_COLUMN = "ExtractedAt"
EXTRACTED_ON_COLUMN = "ExtractedOn"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000

# The parts of an ISO 8601 date-time.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_END_OF_DAY_PATTERN = rf"[T ]24:00(?::00(?:\.0+)?)?{_TIMEZONE_PATTERN}?\z"


def parse_iso_time(text: Column | str) -> Column:
    """Read an ISO date or date-time; one without a zone is in UTC. Anything else gives null.

    A plain cast would also accept a bare year or a time of day, and assume the session's zone.
    """
    text = F.trim(text)
    complete = (
        F.when(
            text.rlike(
                rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}\z"),
            F.concat(text, F.lit(":00Z")),
        )
        .when(
            text.rlike(
                rf"\A{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            F.regexp_replace(text, _HOUR_MINUTE_PATTERN, "$0:00"),
        )
    )
    # A cast refuses 24:00, which ISO 8601 allows for the end of a day.
    day_start = F.unix_micros(
        F.overlay(complete, F.lit("00"), 12).try_cast("timestamp")
    )
    day_end = F.when(
        text.rlike(_END_OF_DAY_PATTERN), F.timestamp_micros(day_start + _MICROS_PER_DAY)
    )
    return F.coalesce(complete.try_cast("timestamp"), day_end)


def from_utc_ntz(clock: Column) -> Column:
    """The instant at which a UTC clock shows this date or zone-less time."""
    since_epoch = clock.cast("timestamp_ntz") - F.expr(_EPOCH)
    return F.timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def to_utc_ntz(instant: Column | str) -> Column:
    """What a UTC clock shows at an instant, as a zone-less time."""
    return F.expr(_EPOCH) + F.unix_micros(instant) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def utc_day(instant: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return to_utc_ntz(instant).cast("date")
