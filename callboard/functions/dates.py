"""Timestamp, date and month expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_HOURS_MINUTES = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_DATE = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    rf"(T{_HOURS_MINUTES}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOURS_MINUTES})?)?\z"
)


def parse_instant(text: str) -> Column:
    """Parse the named ISO-8601 string column as a timestamp, returning null if invalid.

    The time defaults to midnight and the offset to UTC. The pattern is checked first because
    Spark's cast alone also accepts padding, partial dates and zone names.
    """
    return F.expr(f"""
        CASE
            WHEN NOT {text} RLIKE r'{_ISO_DATE}' THEN NULL
            WHEN length({text}) = 10 THEN try_cast({text} || 'T00:00:00Z' AS timestamp)
            WHEN endswith({text}, 'Z') THEN try_cast({text} AS timestamp)
            WHEN substr({text}, -6, 1) IN ('+', '-')
                THEN try_cast(left({text}, length({text}) - 6) || 'Z' AS timestamp)
                     - try_cast(substr({text}, -6) AS interval hour to minute)
            ELSE try_cast({text} || 'Z' AS timestamp)
        END
    """)


def day_of(instant: Column | str, zone: str = UTC) -> Column:
    """Return the date of a timestamp in ``zone``."""
    local_ts = instant if zone == UTC else F.from_utc_timestamp(instant, zone)
    return F.date_from_unix_date(F.floor(F.unix_seconds(local_ts) / SECONDS_PER_DAY))


def month_of_day(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def month_of(instant: Column | str, zone: str = UTC) -> Column:
    """Return the ``yyyy-MM`` month of a timestamp in ``zone``."""
    return month_of_day(day_of(instant, zone))


def local_month(date_text: Column | str) -> Column:
    """Extract ``yyyy-MM`` from a valid date string without time zone conversion."""
    return F.substring_index(date_text, "-", 2)


def rollup_periods(month: Column | str) -> Column:
    """Return the rollup periods for a ``yyyy-MM`` value: the month, its year, and ``ALL``."""
    return F.array(month, F.substring_index(month, "-", 1), F.lit("ALL"))


def start_of_day(day: date | Column, zone: str = UTC) -> Column:
    """Return the timestamp at which ``day`` starts in ``zone``."""
    utc_midnight = F.timestamp_seconds(
        F.unix_date(F.lit(day)).cast("long") * SECONDS_PER_DAY
    )
    return utc_midnight if zone == UTC else F.to_utc_timestamp(utc_midnight, zone)


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss+00:00``, dropping fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("second", F.unix_seconds(instant), epoch).cast("string")
    return F.concat(F.translate(utc_text, " ", "T"), F.lit("+00:00"))


def epoch_seconds(instant: Column | str) -> Column:
    """Convert a timestamp to Unix epoch seconds, truncated toward zero."""
    return F.call_function("div", F.unix_micros(instant), F.lit(MICROS_PER_SECOND))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert Unix epoch seconds to a timestamp, returning null on overflow."""
    return F.timestamp_micros(F.try_multiply(seconds, F.lit(MICROS_PER_SECOND)))


def minutes_until(instant: Column | str, since: Column | str) -> Column:
    """Return the minutes from ``since`` to ``instant``, truncated toward zero."""
    micros = F.unix_micros(instant) - F.unix_micros(since)
    return F.call_function("div", micros, F.lit(60 * MICROS_PER_SECOND))
