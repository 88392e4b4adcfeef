"""The usage metrics as aggregations under ``groupBy(*by)``.

``by`` defaults to ``("user_id",)``; ``by=()`` aggregates the whole input as
one group. Every aggregate here is partial-aggregatable, so Spark combines
map-side before the shuffle and a very large account never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestats.functions import values as V
from ridestats.operators import transforms as T

BY_ACCOUNT = ("user_id",)


def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def total_reservations(reservations: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """All rows, including zero-minute, negative, null-valued and repeated ones."""
    return reservations.groupBy(*by).agg(F.count(F.lit(1)).alias("total_reservations"))


def unique_cars(reservations: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """Distinct plates as exact text; a null plate is the car ''."""
    filled = T.fill_zero_values(reservations)
    return filled.groupBy(*by).agg(F.count_distinct("plate").alias("unique_cars"))


def approx_unique_cars(
    reservations: DataFrame, by: Sequence[str] = BY_ACCOUNT, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct plates (1% relative standard error).

    The sketch merges map-side, so even an account with a third of all rows
    is estimated without gathering its plates in one place.
    """
    filled = T.fill_zero_values(reservations)
    return filled.groupBy(*by).agg(
        F.approx_count_distinct("plate", rsd).cast("double").alias("unique_cars_estimate")
    )


def minutes_by_tariff(
    reservations: DataFrame,
    by: Sequence[str] = BY_ACCOUNT,
    threshold: int = V.TRIP_THRESHOLD_MINUTES,
) -> DataFrame:
    """Sum of minutes per tariff class; a whole row goes to one class."""
    m = T.with_minutes(reservations)
    trip = F.col("minutes") > F.lit(threshold)
    return m.groupBy(*by).agg(
        _zero_sum(F.when(trip, F.col("minutes"))).cast("bigint").alias("trip_minutes"),
        _zero_sum(F.when(~trip, F.col("minutes"))).cast("bigint").alias("payg_minutes"),
    )


def minutes_per_year(
    reservations: DataFrame, by: Sequence[str] = BY_ACCOUNT, tz: str = "UTC"
) -> DataFrame:
    """Minutes per start year over rows with non-zero minutes.

    A year whose rows all had 0 minutes is absent; one whose minutes cancel
    out is present with 0.
    """
    m = T.nonzero_reservations(reservations)
    m = m.withColumn("year", V.year_of_epoch_seconds(F.col("start_s"), tz))
    return m.groupBy(*by, "year").agg(F.sum("minutes").cast("bigint").alias("minutes"))


def minutes_per_month(
    reservations: DataFrame, by: Sequence[str] = BY_ACCOUNT, tz: str = "UTC"
) -> DataFrame:
    """Minutes per start year and month over rows with non-zero minutes.

    The same rows as :func:`minutes_per_year` at a finer grain: summing a
    group's months of one year gives that year's minutes.
    """
    m = T.nonzero_reservations(reservations)
    m = m.withColumn("year", V.year_of_epoch_seconds(F.col("start_s"), tz)).withColumn(
        "month", V.month_of_epoch_seconds(F.col("start_s"), tz)
    )
    return m.groupBy(*by, "year", "month").agg(F.sum("minutes").cast("bigint").alias("minutes"))


def year_series(per_year: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """Each group's (year, minutes) pairs as one list, ascending by year."""
    return per_year.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("year", "minutes"))).alias("minutes_per_year")
    )


def total_invoices(bills: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    return bills.groupBy(*by).agg(F.count(F.lit(1)).alias("total_invoices"))


def total_vouchers(vouchers: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    return vouchers.groupBy(*by).agg(F.count(F.lit(1)).alias("total_vouchers"))


def spent(amount_sum: Column) -> Column:
    """Round a money sum once, half to even, to two places."""
    return F.bround(F.coalesce(amount_sum, F.lit(0)), 2).cast("decimal(38,2)")


def total_spent(bills: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """Exact sum of bill amounts (whole currency), rounded once half-even."""
    return bills.groupBy(*by).agg(spent(F.sum("amount")).alias("total_spent"))


def total_spent_from_invoices(invoices: DataFrame, by: Sequence[str] = BY_ACCOUNT) -> DataFrame:
    """As ``total_spent`` from invoices in minor units: the sum is scaled once."""
    return invoices.groupBy(*by).agg(
        spent(F.sum(F.coalesce(F.col("amount_minor"), F.lit(0))) * F.lit(0.01).cast("decimal(2,2)"))
        .alias("total_spent")
    )


def voucher_minutes(
    vouchers: DataFrame,
    by: Sequence[str] = BY_ACCOUNT,
    threshold: int = V.VOUCHER_THRESHOLD_MINUTES,
) -> DataFrame:
    """Free and bought voucher minutes, unrounded; 40 is free, 40.5 bought."""
    v = F.coalesce(F.col("value"), F.lit(0)).cast("decimal(20,4)")
    bought = v > F.lit(threshold)
    return vouchers.groupBy(*by).agg(
        _zero_sum(F.when(~bought, v)).cast("decimal(38,4)").alias("free_minutes"),
        _zero_sum(F.when(bought, v)).cast("decimal(38,4)").alias("bought_minutes"),
    )


#: Precision of stored car summaries: the logarithm of their registers, for a standard error under 1 %.
SUMMARY_BITS = 14


def car_summaries(reservations: DataFrame, tz: str = "UTC") -> DataFrame:
    """A sketch of the cars that each account used in each start year.

    Sketches are small however many trips there are, and merge without them.
    """
    r = T.fill_zero_values(reservations)
    year = V.year_of_epoch_seconds(F.col("start_s"), tz)
    return r.groupBy("user_id", year.alias("year")).agg(F.hll_sketch_agg("plate", F.lit(SUMMARY_BITS)).alias("cars"))


def cars_by_years(summaries: DataFrame) -> DataFrame:
    """Estimated distinct cars of each account from any of its years to any later one, from ``car_summaries``."""
    years = summaries.select("user_id", "year")
    spans = years.withColumnRenamed("year", "from_year").join(years.withColumnRenamed("year", "to_year"), "user_id")
    within = spans.filter("from_year <= to_year").join(summaries, "user_id").filter("year between from_year and to_year")
    merged = within.groupBy("user_id", "from_year", "to_year").agg(F.hll_union_agg("cars").alias("cars"))
    return merged.select(
        "user_id", "from_year", "to_year", F.hll_sketch_estimate("cars").cast("double").alias("unique_cars_estimate")
    )
