"""Time expressions: local days, zone offsets, mixed creation times, wall-clock repair.

All expressions work on epoch values or on explicit zone columns, so their
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.values import as_double, as_string, is_number

DAY_MICROS = 86_400_000_000
MINUTE_MS = 60_000

ISO_PATTERN = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?"
               r"(Z|[+-]\d{2}:\d{2})?$")


def local_wall_micros(ts: Column, zone: Column) -> Column:
    """Epoch microseconds of the local wall-clock reading of instant ``ts`` in ``zone``."""
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def local_date(ts: Column, zone: Column) -> Column:
    """Calendar date of instant ``ts`` in ``zone``."""
    return F.date_from_unix_date(
        F.floor(local_wall_micros(ts, zone) / F.lit(DAY_MICROS)).cast("int"))


def offset_ms_at(epoch_ms: Column, zone: Column) -> Column:
    """UTC offset of ``zone`` at the instant ``epoch_ms``, in ms rounded to minutes."""
    raw = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone)) - epoch_ms
    return (F.round(raw / F.lit(MINUTE_MS)) * F.lit(MINUTE_MS)).cast("long")


def offset_minutes(ts: Column, zone: Column) -> Column:
    return (offset_ms_at(F.unix_millis(ts), zone) / F.lit(MINUTE_MS)).cast("int")


def mixed_time_ms(v: Column) -> Column:
    """Epoch milliseconds from a creation-time value of mixed kind.

    JSON numbers below 10^10 are epoch seconds, larger ones epoch milliseconds,
    fractions cut down to the millisecond. ISO-8601 text (date, T or space,
    time, optional fraction, optional Z or +-HH:MM) is read as that instant,
    zone-less text as UTC. Anything else gives NULL.
    """
    num = as_double(v)
    from_number = F.floor(F.when(num < F.lit(1e10), num * F.lit(1000.0))
                          .otherwise(num)).cast("long")
    text = as_string(v)
    date_part = F.regexp_extract(text, ISO_PATTERN, 1)
    time_part = F.regexp_extract(text, ISO_PATTERN, 2)
    frac = F.regexp_extract(text, ISO_PATTERN, 3)
    zone = F.regexp_extract(text, ISO_PATTERN, 4)
    millis = F.substring(F.concat(F.substring(frac, 2, 3), F.lit("000")), 1, 3)
    zone_text = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    iso = F.concat(date_part, F.lit("T"), time_part, F.lit("."), millis, zone_text)
    parsed = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    from_text = F.when(text.rlike(ISO_PATTERN), F.unix_millis(parsed))
    return F.when(is_number(v), from_number).otherwise(from_text)


def repair_wall_clock(wall_ms: Column, zone: Column) -> Column:
    """Reread a UTC-shaped wall-clock reading in ``zone`` as the true instant (ms).

    Two passes: c1 = w - off(w); result = w - off(c1). In a spring-forward gap
    the reading lands an hour later, in the repeated autumn hour on the
    earlier instant.
    """
    first = wall_ms - offset_ms_at(wall_ms, zone)
    return wall_ms - offset_ms_at(first, zone)


def _clock_parts(micros: Column) -> tuple[Column, Column, Column, Column, Column]:
    """Date, hour, minute, second and microsecond of a wall-clock reading, without a session zone."""
    date = F.date_from_unix_date(F.floor(micros / F.lit(DAY_MICROS)).cast("int"))
    rest = F.pmod(micros, F.lit(DAY_MICROS))
    second = F.floor(rest / 1_000_000)
    return (date, F.floor(second / 3600).cast("int"), F.floor(second / 60 % 60).cast("int"),
            (second % 60).cast("int"), (rest % 1_000_000).cast("int"))


def utc_second(ts: Column) -> Column:
    """An instant in UTC as YYYY-MM-DD HH:MM:SS, cut to the second."""
    date, hour, minute, second, _ = _clock_parts(F.unix_micros(ts))
    return F.format_string("%s %02d:%02d:%02d", date.cast("string"), hour, minute, second)


def utc_iso(ts: Column) -> Column:
    """An instant as ISO-8601 text in UTC with microseconds."""
    date, hour, minute, second, micro = _clock_parts(F.unix_micros(ts))
    return F.format_string("%sT%02d:%02d:%02d.%06dZ", date.cast("string"), hour, minute, second, micro)


def display_text(ts: Column, zone: Column) -> Column:
    """An instant as the views show it in ``zone``: month/day/year and a 12-hour clock."""
    date, hour, minute, second, _ = _clock_parts(local_wall_micros(ts, zone))
    half = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    shown = F.format_string("%d/%d/%d, %d:%02d:%02d %s", F.month(date), F.day(date), F.year(date),
                            F.pmod(hour + 11, F.lit(12)) + 1, minute, second, half)
    return F.when(ts.isNotNull(), shown)
