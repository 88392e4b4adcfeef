"""Row-level transforms of the typed tables.

Each keeps one output row per input row (a bag: repeats stay) except
``nonzero_reservations``, which filters. All are narrow projections that fuse
into the scan's codegen stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestats.functions import values as V


def fill_zero_values(reservations: DataFrame) -> DataFrame:
    """Missing values become the decoder's zero values: '', 0 and 0.

    Plates are kept exactly as written: no trimming or case folding.
    """
    return reservations.select(
        "user_id",
        F.coalesce(F.col("plate"), F.lit("")).alias("plate"),
        F.coalesce(F.col("start_s"), F.lit(0).cast("bigint")).alias("start_s"),
        F.coalesce(F.col("end_s"), F.lit(0).cast("bigint")).alias("end_s"),
    )


def with_minutes(reservations: DataFrame) -> DataFrame:
    """Adds signed whole ``minutes``, truncated toward zero, after zero-filling."""
    filled = fill_zero_values(reservations)
    return filled.withColumn("minutes", V.minutes(F.col("start_s"), F.col("end_s")))


def nonzero_reservations(reservations: DataFrame) -> DataFrame:
    """Reservations of at least one whole minute either way; negatives stay."""
    return with_minutes(reservations).filter(F.col("minutes") != 0)


def with_start_year(reservations: DataFrame, tz: str = "UTC") -> DataFrame:
    """Adds the calendar ``year`` of the start instant in ``tz``.

    A missing start becomes 0 and so lands in 1970. The session time zone
    never enters.
    """
    filled = fill_zero_values(reservations)
    return filled.withColumn("year", V.year_of_epoch_seconds(F.col("start_s"), tz))


def with_tariff(reservations: DataFrame, threshold: int = V.TRIP_THRESHOLD_MINUTES) -> DataFrame:
    """Adds ``minutes`` and ``tariff``: 'trip' above the threshold, else 'payg'."""
    return with_minutes(reservations).withColumn("tariff", V.tariff(F.col("minutes"), threshold))


def invoices_to_bills(invoices: DataFrame) -> DataFrame:
    """Invoices in minor units to bills in whole currency, divided exactly once.

    A null amount becomes 0 and a null instant 0001-01-01T00:00:00Z.
    """
    return invoices.select(
        "user_id",
        V.or_zero_instant(F.col("billed_at")).alias("billed_at"),
        V.minor_to_major(F.coalesce(F.col("amount_minor"), F.lit(0))).alias("amount"),
    )


def fill_voucher_zero_values(vouchers: DataFrame) -> DataFrame:
    return vouchers.select(
        "user_id",
        V.or_zero_instant(F.col("granted_at")).alias("granted_at"),
        F.coalesce(F.col("value"), F.lit(0)).cast("decimal(20,4)").alias("value"),
    )


def with_voucher_kind(vouchers: DataFrame, threshold: int = V.VOUCHER_THRESHOLD_MINUTES) -> DataFrame:
    """Adds ``kind``: 'bought' above the threshold, else 'free' (40 is free)."""
    filled = fill_voucher_zero_values(vouchers)
    return filled.withColumn("kind", V.voucher_kind(F.col("value"), threshold))
