"""Plant-clock conversions.

Readings carry the plant's local wall clock (UTC+7) with no zone stored. Metrics
are reported in UTC, so every dashboard series converts first. All functions work
on `timestamp_ntz` and never consult the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatstream.schemas import PLANT_ZONE

_EPOCH_NTZ = "1970-01-01 00:00:00"


def local_to_utc(ts: Column | str, zone: str = PLANT_ZONE) -> Column:
    """Read a local `timestamp_ntz` as wall time in `zone` and return UTC wall time.

    With the default fixed offset this subtracts seven hours:
    2024-01-01 07:00:00 becomes 2024-01-01 00:00:00. Null stays null.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), col)


def utc_to_local(ts: Column | str, zone: str = PLANT_ZONE) -> Column:
    """Inverse of `local_to_utc`: UTC wall time to the plant's local wall time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), col)


def ntz_epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a `timestamp_ntz`, zone-free."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col)


def stamp_time(scan: Column | str, start: str, step_seconds: int) -> Column:
    """Local time of the n-th reading of a run: start + (scan - 1) * step seconds."""
    col = F.col(scan) if isinstance(scan, str) else scan
    return F.timestamp_add(
        "SECOND", (col - F.lit(1)) * F.lit(step_seconds), F.lit(start).cast("timestamp_ntz")
    )
