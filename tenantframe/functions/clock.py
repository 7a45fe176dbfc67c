"""Column expressions for UTC timestamps stored as ``TIMESTAMP_NTZ``.

Spark's built-in truncation converts these values through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These functions use interval arithmetic instead.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_format, expr, lit, pmod

from tenantframe.functions import ColumnOrName, as_column

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def micros_to_timestamp(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of ``epoch_micros``."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def floor_time(timestamp: ColumnOrName, window_micros: int) -> Column:
    """Round ``timestamp`` down to the start of its tumbling window of ``window_micros`` microseconds."""
    return as_column(timestamp) - expr(_MICROSECOND) * pmod(
        epoch_micros(timestamp), lit(window_micros)
    )


def utc_timestamp_literal(timestamp: datetime | str | None = None) -> Column:
    """Return a UTC timestamp literal. Defaults to the time of this call, so the value is stable across retries."""
    dt = (
        datetime.fromisoformat(timestamp)
        if isinstance(timestamp, str)
        else timestamp or datetime.now(UTC)
    )
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def format_date(date: ColumnOrName) -> Column:
    """Format a date as, for example, '5 March 2023'."""
    return date_format(date, "d MMMM yyyy")
