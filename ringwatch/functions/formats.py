"""Number and time formatting shared by alerts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_MS = 5 * 60 * 1000


def two_decimals(x: Column) -> Column:
    """``%.2f``: two decimals, half up from the shortest decimal form."""
    return F.format_string("%.2f", x)


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def window_start_ms(ms: Column, width_ms: int = WINDOW_MS) -> Column:
    """Start of the tumbling window (aligned to the epoch) holding ``ms``."""
    return ms - F.pmod(ms, F.lit(width_ms))


def hour_utc(ts: Column) -> Column:
    """Timestamp truncated to the hour on the UTC clock, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def local_time(ms: Column, zone: str = "America/Regina",
               pattern: str = "yyyy-MM-dd HH:mm:ss.SSS", with_zone: bool = False) -> Column:
    """Epoch milliseconds shown as wall-clock time in ``zone``.

    ``with_zone`` appends the zone id (the pattern letter for zones would
    print the session's zone, not ``zone``).
    """
    seconds = (ms.cast("decimal(20,0)") / 1000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    shown = F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc), pattern)
    return F.concat(shown, F.lit(" " + zone)) if with_zone else shown


def utc_timestamp(text: Column, pattern: str) -> Column:
    """Parse ``text`` (the whole value) with ``pattern`` as a UTC wall-clock time."""
    return F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(pattern + " XXX"))
