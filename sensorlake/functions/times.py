"""Time conversions for message stamps.

Epoch times are kept as doubles in seconds (never 32-bit floats, which are
128 s apart at current epoch values) and ordering or joining is done on the
integer nanosecond values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def publish_time(secs, nsecs) -> Column:
    """Header stamp as fractional epoch seconds: ``secs + nsecs / 1e9``."""
    return _c(secs).cast("double") + _c(nsecs).cast("double") / F.lit(1e9)


def gps_time(gps_secs, gps_micros) -> Column:
    """Receiver time as fractional seconds: ``GPSSecs + GPSMicroSecs / 1e6``."""
    return _c(gps_secs).cast("double") + _c(gps_micros).cast("double") / F.lit(1e6)


def record_time_seconds(record_time_ns) -> Column:
    """Recorder time in integer nanoseconds as fractional epoch seconds."""
    return _c(record_time_ns).cast("double") / F.lit(1e9)


def ns_to_timestamp(ns) -> Column:
    """Epoch nanoseconds as a microsecond timestamp (UTC instant, truncated)."""
    # Whole numbers only: as a double, a nanosecond time can round up to the next microsecond.
    return F.timestamp_micros(F.call_function("div", _c(ns) - F.pmod(_c(ns), F.lit(1000)), F.lit(1000)))


def stamp_to_timestamp_ntz(secs, nsecs) -> Column:
    """Calendar timestamp without zone for a ``(secs, nsecs)`` stamp.

    ``secs * 1e6 + floor(nsecs / 1000)`` microseconds after the epoch.  Adding
    an interval to a zone-less epoch literal keeps the result independent of
    the session time zone.
    """
    micros = _c(secs).cast("bigint") * F.lit(1000000) + F.floor(_c(nsecs) / F.lit(1000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))
