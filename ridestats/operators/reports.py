"""Reports: all ten usage metrics per account or over the whole fleet.

Plan shape (``usage_report``):

* reservations are read once and pre-aggregated at the grain
  (account, start year, plate) with map-side combine; the per-year series,
  the tariff sums and the distinct-car count are all derived from that
  pre-aggregate, so an account holding a large share of all rows is spread
  over its (year, plate) keys instead of one task;
* invoices and vouchers are aggregated per account on their own;
* the per-account results are combined by a union and one more aggregation
  rather than a chain of outer joins: every part has one row per account, so
  the combine is a cheap shuffle of small rows and needs no join strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestats.functions import values as V
from ridestats.operators import metrics as M
from ridestats.operators import transforms as T
from ridestats.schemas import REPORT_COLUMNS

RESERVATION_METRICS = ("total_reservations", "unique_cars", "trip_minutes", "payg_minutes", "minutes_per_year")
FINANCIAL_METRICS = ("total_invoices", "total_vouchers", "total_spent", "free_minutes", "bought_minutes")

_TYPES = dict(REPORT_COLUMNS)


def reservation_rollup(
    reservations: DataFrame,
    by: Sequence[str] = M.BY_ACCOUNT,
    tz: str = "UTC",
    threshold: int = V.TRIP_THRESHOLD_MINUTES,
) -> DataFrame:
    """Pre-aggregate of reservations at the grain (*by, year, plate)."""
    m = T.with_minutes(reservations).withColumn(
        "year", V.year_of_epoch_seconds(F.col("start_s"), tz)
    )
    trip = F.col("minutes") > F.lit(threshold)
    return m.groupBy(*by, "year", "plate").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(trip, F.col("minutes"))), F.lit(0)).alias("trip"),
        F.coalesce(F.sum(F.when(~trip, F.col("minutes"))), F.lit(0)).alias("payg"),
        F.count_if(F.col("minutes") != 0).alias("nonzero"),
        F.sum("minutes").alias("minutes"),
    )


def reservation_summary(
    reservations: DataFrame,
    by: Sequence[str] = M.BY_ACCOUNT,
    tz: str = "UTC",
    threshold: int = V.TRIP_THRESHOLD_MINUTES,
) -> DataFrame:
    """Reservation count, distinct cars, tariff minutes and the year series.

    One row per group present in ``reservations``. Zero-minute rows count as
    reservations and cars but are left out of the year series.
    """
    rollup = reservation_rollup(reservations, by, tz, threshold)
    # One pass gives both a row for each year and one for each car.
    parts = rollup.groupingSets([[*by, "year"], [*by, "plate"]], *by, "year", "plate").agg(
        (F.grouping("plate") == 1).alias("of_year"),
        *[F.sum(c).alias(c) for c in ("n", "trip", "payg", "nonzero", "minutes")],
    )
    of_year = F.col("of_year")
    year_entry = F.when(
        of_year & (F.col("nonzero") > 0),
        F.struct(F.col("year"), F.col("minutes").cast("bigint").alias("minutes")),
    )
    summary = parts.groupBy(*by).agg(
        F.sum(F.when(of_year, F.col("n"))).cast("bigint").alias("total_reservations"),
        F.count_if(~of_year & F.col("plate").isNotNull()).alias("unique_cars"),
        F.sum(F.when(of_year, F.col("trip"))).cast("bigint").alias("trip_minutes"),
        F.sum(F.when(of_year, F.col("payg"))).cast("bigint").alias("payg_minutes"),
        F.sort_array(F.collect_list(year_entry)).alias("minutes_per_year"),
    )
    return summary.select(*by, *[_filled(c) for c in RESERVATION_METRICS])


def financial_summary(
    bills: DataFrame,
    vouchers: DataFrame,
    by: Sequence[str] = M.BY_ACCOUNT,
    threshold: int = V.VOUCHER_THRESHOLD_MINUTES,
) -> DataFrame:
    """Invoice and voucher counts, money spent and voucher minutes.

    One row per group present in either table; the other table's metrics
    are 0 for a group present in only one.
    """
    b = bills.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_invoices"),
        M.spent(F.sum(F.coalesce(F.col("amount"), F.lit(0)))).alias("total_spent"),
    )
    v = _voucher_parts(vouchers, by, threshold)
    combined = _combine([b, v], by)
    return combined.select(*by, *[_filled(c) for c in FINANCIAL_METRICS])


def _voucher_parts(vouchers: DataFrame, by: Sequence[str], threshold: int) -> DataFrame:
    v = F.coalesce(F.col("value"), F.lit(0)).cast("decimal(20,4)")
    bought = v > F.lit(threshold)
    return vouchers.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_vouchers"),
        F.coalesce(F.sum(F.when(~bought, v)), F.lit(0)).cast("decimal(38,4)").alias("free_minutes"),
        F.coalesce(F.sum(F.when(bought, v)), F.lit(0)).cast("decimal(38,4)").alias("bought_minutes"),
    )


def usage_report(
    users: DataFrame | None,
    reservations: DataFrame,
    bills: DataFrame,
    vouchers: DataFrame,
    by: Sequence[str] = M.BY_ACCOUNT,
    tz: str = "UTC",
    trip_threshold: int = V.TRIP_THRESHOLD_MINUTES,
    voucher_threshold: int = V.VOUCHER_THRESHOLD_MINUTES,
) -> DataFrame:
    """All ten usage metrics, in report order.

    With ``users`` given, there is one row per account in ``users`` (rows of
    other accounts are ignored) and accounts without data get 0 and [].
    With ``users=None`` there is one row per group present in any table;
    with ``by=()`` that is exactly one row for the whole fleet.
    """
    parts = [
        reservation_summary(reservations, by, tz, trip_threshold),
        financial_summary(bills, vouchers, by, voucher_threshold),
    ]
    if users is not None:
        parts.append(users.select(*by, F.lit(True).alias("_listed")))
    combined = _combine(parts, by, extra=("_listed",) if users is not None else ())
    if users is not None:
        combined = combined.filter(F.col("_listed"))
    return combined.select(*by, *[_filled(c) for c, _ in REPORT_COLUMNS])


def usage_report_from_invoices(
    users: DataFrame | None,
    reservations: DataFrame,
    invoices: DataFrame,
    vouchers: DataFrame,
    by: Sequence[str] = M.BY_ACCOUNT,
    tz: str = "UTC",
) -> DataFrame:
    """``usage_report`` over the typed invoices table (amounts in minor units)."""
    return usage_report(users, reservations, T.invoices_to_bills(invoices), vouchers, by, tz)


def _combine(parts: list[DataFrame], by: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Outer-combine per-group parts that each have at most one row per group."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    value_cols = [c for c in union.columns if c not in by]
    return union.groupBy(*by).agg(*[F.first(c, ignorenulls=True).alias(c) for c in value_cols])


def _filled(name: str, column: str | None = None):
    kind = _TYPES[name]
    if kind.startswith("array"):
        zero = F.array().cast(kind)
    else:
        zero = F.lit(0).cast(kind)
    return F.coalesce(F.col(column or name).cast(kind), zero).alias(name)


def usage_report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Which metrics differ between two usage reports, for each account of ``after``.

    An account that ``before`` lacks is 'new', and its metrics other than 0
    and [] count as changed.
    """
    metrics = [name for name, _ in REPORT_COLUMNS]
    old = before.select(
        F.col("user_id").alias("old_user_id"), F.lit(True).alias("known"), *[F.col(m).alias(f"old_{m}") for m in metrics]
    )
    changed = F.array_compact(F.array(*[F.when(F.col(m) != _filled(m, f"old_{m}"), F.lit(m)) for m in metrics]))
    status = F.when(F.col("known").isNull(), "new").when(F.size(changed) > 0, "changed").otherwise("same")
    return after.join(old, F.col("user_id").eqNullSafe(F.col("old_user_id")), "left").select(
        "user_id", status.alias("status"), changed.alias("changed_metrics")
    )


def account_year_tariff_minutes(
    reservations: DataFrame, tz: str = "UTC", threshold: int = V.TRIP_THRESHOLD_MINUTES
) -> DataFrame:
    """Reservations and minutes per (account, start year, tariff), non-zero rows only."""
    m = T.nonzero_reservations(reservations)
    m = m.withColumn("year", V.year_of_epoch_seconds(F.col("start_s"), tz)).withColumn(
        "tariff", V.tariff(F.col("minutes"), threshold)
    )
    return m.groupBy("user_id", "year", "tariff").agg(
        F.count(F.lit(1)).alias("reservations"),
        F.sum("minutes").cast("bigint").alias("minutes"),
    )


def spend_per_year(invoices: DataFrame, tz: str = "UTC") -> DataFrame:
    """Invoices and money spent per (account, billing year); null dates land in year 1."""
    bills = T.invoices_to_bills(invoices)
    bills = bills.withColumn("year", V.year_of_instant(F.col("billed_at"), tz))
    return bills.groupBy("user_id", "year").agg(
        F.count(F.lit(1)).alias("invoices"),
        M.spent(F.sum("amount")).alias("total_spent"),
    )


def cost_per_minute(reservations: DataFrame, invoices: DataFrame, tz: str = "UTC") -> DataFrame:
    """Money spent per minute driven, for each account and year.

    Only finished trips of at least a minute count: open trips and reversed
    times would distort the cost. A year without such trips has the cost null.
    """
    by = ("user_id", "year")
    trips = T.with_minutes(reservations).filter(
        (F.col("start_s") != 0) & (F.col("end_s") != 0) & (F.col("minutes") > 0)
    )
    driven = (
        trips.withColumn("year", V.year_of_epoch_seconds(F.col("start_s"), tz))
        .groupBy(*by)
        .agg(F.sum("minutes").alias("minutes"))
    )
    both = _combine([driven, spend_per_year(invoices, tz).drop("invoices")], by)
    minutes = F.coalesce(F.col("minutes"), F.lit(0)).cast("bigint")
    spent = _filled("total_spent")
    return both.select(
        *by,
        minutes.alias("minutes"),
        spent,
        F.try_divide(spent.cast("double"), minutes.cast("double")).alias("cost_per_minute"),
    )


def voucher_minutes_per_year(
    vouchers: DataFrame, tz: str = "UTC", threshold: int = V.VOUCHER_THRESHOLD_MINUTES
) -> DataFrame:
    """Vouchers and free/bought minutes per (account, grant year)."""
    v = T.fill_voucher_zero_values(vouchers)
    v = v.withColumn("year", V.year_of_instant(F.col("granted_at"), tz))
    bought = F.col("value") > F.lit(threshold)
    return v.groupBy("user_id", "year").agg(
        F.count(F.lit(1)).alias("vouchers"),
        F.coalesce(F.sum(F.when(~bought, F.col("value"))), F.lit(0)).cast("decimal(38,4)").alias("free_minutes"),
        F.coalesce(F.sum(F.when(bought, F.col("value"))), F.lit(0)).cast("decimal(38,4)").alias("bought_minutes"),
    )
