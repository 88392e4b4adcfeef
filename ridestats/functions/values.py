"""Zero values, minutes, years and classes as column expressions.

All of these stay inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zero instant of a missing date: 0001-01-01T00:00:00Z, in microseconds
# since the epoch (proleptic Gregorian calendar).
ZERO_INSTANT_MICROS = -62135596800000000

TRIP_THRESHOLD_MINUTES = 120
VOUCHER_THRESHOLD_MINUTES = 40


def zero_instant() -> Column:
    """0001-01-01T00:00:00Z as a timestamp, independent of the session zone."""
    return F.timestamp_micros(F.lit(ZERO_INSTANT_MICROS))


def or_zero_instant(ts: Column) -> Column:
    return F.coalesce(ts, zero_instant())


def minutes(start_s: Column, end_s: Column) -> Column:
    """Signed whole minutes from start to end, truncated toward zero.

    ``div`` truncates, so -59 s is 0 and -119 s is -1, as the per-row
    truncation of a duration gives; ``floor`` would be wrong for negatives.
    A difference beyond 64 bits is taken in decimals.
    """
    wide = end_s.cast("decimal(20,0)") - start_s.cast("decimal(20,0)")
    seconds = F.try_subtract(end_s, start_s)
    return F.coalesce(F.call_function("div", seconds, F.lit(60)), F.call_function("div", wide, F.lit(60))).cast("bigint")


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


# Instants of the years 1 to 9999 in epoch seconds, a day short at either end for zones.
_CALENDAR = (-62135510400, 253402214400)

# The calendar repeats every 400 years.
_CYCLE_YEARS, _CYCLE_SECONDS = 400, 12_622_780_800


def _cycles_off(seconds: Column) -> Column:
    """Whole cycles to take from an instant so that it has a place in the calendar; 0 if it has one.

    Later instants land in the 24th to 28th century and earlier ones in the
    4th to 8th, where a zone has its latest and its first offsets.
    """
    cycles = F.call_function("div", seconds, F.lit(_CYCLE_SECONDS))
    return F.when(seconds.between(*_CALENDAR), 0).when(seconds > 0, cycles - 1).otherwise(cycles + 3)


def _wall_of_epoch_seconds(seconds: Column, tz: str) -> Column:
    """Wall clock in zone ``tz``, whole calendar cycles away where the years 1 to 9999 don't reach.

    A TIMESTAMP_NTZ built from the epoch offset is the UTC wall clock, so the
    session time zone never enters.
    """
    wall = F.timestamp_add("SECOND", seconds - _cycles_off(seconds) * _CYCLE_SECONDS, _epoch_ntz())
    return wall if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)


def year_of_epoch_seconds(seconds: Column, tz: str = "UTC") -> Column:
    """Calendar year of an instant given in epoch seconds, in zone ``tz``.

    Far-off instants, such as one sent in milliseconds, have their year too;
    it is null only where it doesn't fit an int. Year 0 comes before year 1.
    """
    year = F.year(_wall_of_epoch_seconds(seconds, tz)) + _cycles_off(seconds) * _CYCLE_YEARS
    return F.when(year.between(-(2**31), 2**31 - 1), year).cast("int")


def month_of_epoch_seconds(seconds: Column, tz: str = "UTC") -> Column:
    """Calendar month (1-12) of an instant given in epoch seconds, in zone ``tz``."""
    return F.month(_wall_of_epoch_seconds(seconds, tz)).cast("int")


def year_of_instant(ts: Column, tz: str = "UTC") -> Column:
    """Calendar year of a TIMESTAMP in zone ``tz``, whatever the session zone."""
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
    if tz != "UTC":
        wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), wall)
    return F.year(wall).cast("int")


def tariff(minutes_col: Column, threshold: int = TRIP_THRESHOLD_MINUTES) -> Column:
    """'trip' strictly above the threshold, otherwise 'payg' (pay as you go)."""
    return F.when(minutes_col > F.lit(threshold), F.lit("trip")).otherwise(F.lit("payg"))


def voucher_kind(value: Column, threshold: int = VOUCHER_THRESHOLD_MINUTES) -> Column:
    """'bought' strictly above the threshold, otherwise 'free'."""
    return F.when(value > F.lit(threshold), F.lit("bought")).otherwise(F.lit("free"))


def minor_to_major(amount_minor: Column) -> Column:
    """Minor currency units (hundredths) to whole currency, exactly: x * 0.01."""
    return (amount_minor.cast("decimal(18,2)") * F.lit(0.01).cast("decimal(2,2)")).cast(
        "decimal(20,4)"
    )
