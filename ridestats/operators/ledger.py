"""Which minutes of each trip vouchers paid for, and monthly statements.

Trips take their turn by start, and each uses minutes still left of the vouchers
granted by then, the earliest first. Laid end to end, an account's voucher
minutes form a line, and its trips use up that line from the start: a trip begins
where the one before it ended and stops when it is covered or where the vouchers
granted so far end. So all of it follows from running totals; no account is
worked through trip by trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestats.functions import values as V
from ridestats.operators import metrics as M
from ridestats.operators import transforms as T
from ridestats.operators.running import large_groups, running
from ridestats.session import materialize

_MINUTES = "decimal(38,4)"

#: A large account's events are cut into slices of so many seconds, and its line of voucher minutes into pieces.
SLICE_SECONDS, PIECE_MINUTES = 30 * 86_400, 1_000_000


def finished_trips(reservations: DataFrame) -> DataFrame:
    """Reservations with both times that lasted at least a minute, with their minutes; a null plate is ''."""
    trips = T.with_minutes(reservations)
    return trips.filter((F.col("start_s") != 0) & (F.col("end_s") != 0) & (F.col("minutes") > 0))


def _amount(c: Column) -> Column:
    return c.cast(_MINUTES)


def voucher_ledger(reservations: DataFrame, vouchers: DataFrame, threshold: int = V.VOUCHER_THRESHOLD_MINUTES) -> DataFrame:
    """Each finished trip with the minutes covered by free and by bought vouchers, and those left to pay.

    Vouchers without a positive value grant nothing, and those without a date
    count from the beginning. No voucher expires or covers an earlier trip.
    """
    # Trips begin on whole seconds, so a voucher granted within a second counts from the next one.
    granted = F.coalesce(F.ceil(F.unix_micros("granted_at") / 1_000_000).cast("bigint"), F.lit(-(2**62)))
    grants = vouchers.filter(F.col("value") > 0).select(
        "user_id",
        granted.alias("at"),
        F.coalesce(F.unix_micros("granted_at"), F.lit(-(2**63))).alias("instant"),
        _amount(F.col("value")).alias("value"),
    )
    trips = finished_trips(reservations).select(
        "user_id", F.col("start_s").alias("at"), "end_s", "plate", F.col("minutes").cast("decimal(18,0)").alias("minutes")
    )
    events = grants.unionByName(trips, allowMissingColumns=True).filter(F.col("user_id").isNotNull())
    large = large_groups(reservations.select("user_id").unionByName(vouchers.select("user_id")))
    if not large:
        return _covered_trips(events, threshold, in_slices=False)
    is_large = F.col("user_id").isin(large)
    others = _covered_trips(events.filter(~is_large), threshold, in_slices=False)
    return others.unionByName(_covered_trips(events.filter(is_large), threshold, in_slices=True))


def _covered_trips(events: DataFrame, threshold: int, in_slices: bool) -> DataFrame:
    """The ledger of the accounts in ``events``, each worked out by many tasks if ``in_slices``, else by one."""
    is_trip = F.col("minutes").isNotNull()
    # At the same second vouchers come first, in the order in which they are used up.
    order = ["at", F.asc_nulls_last("instant"), "value", "end_s", "plate"]
    month = F.floor(F.col("at") / SLICE_SECONDS) if in_slices else None
    # In slices, each pass reads the rows before it twice, so they are worked out once and kept.
    kept = materialize if in_slices else lambda rows: rows
    sums = {"granted": ("sum", F.col("value")), "driven": ("sum", F.col("minutes"))}
    events = kept(running(events, ["user_id"], month, order, sums))

    # A trip that found too few minutes leaves the line used up to where it was granted.
    granted, driven, minutes = (_amount(F.coalesce(name, F.lit(0))) for name in ("granted", "driven", "minutes"))
    shortage = F.when(is_trip, granted - driven)
    # Repeated trips are equal in ``order``. They must stay in the order taken above: one task keeps
    # its rows as they are for a second total in the same order, and slices are sorted by the first total.
    again = [*order, "driven"] if in_slices else order
    events = kept(running(events, ["user_id"], month, again, {"least": ("min", shortage)}, before=True))
    used_before = _amount(driven - minutes + F.least(F.lit(0), F.coalesce("least", F.lit(0))))
    used = _amount(F.least(used_before + minutes, granted))
    is_bought = F.col("value") > threshold
    lines = events.filter(is_trip | is_bought).select(
        "user_id",
        "plate",
        F.col("at").alias("start_s"),
        "end_s",
        "minutes",
        F.when(is_trip, used).otherwise(granted - F.col("value")).cast(_MINUTES).alias("place"),
        F.when(is_trip, used - used_before).cast(_MINUTES).alias("covered"),
        F.when(is_bought, F.col("value")).alias("bought"),
        F.when(is_bought, granted).alias("bought_end"),
    )
    # Of the minutes up to a place of the line, those of bought vouchers that begin before it
    # were bought, less what the last of them has left. Trips that found nothing come last.
    along = ["place", F.desc("covered")]
    piece = F.floor(F.col("place") / PIECE_MINUTES) if in_slices else None
    totals = {"bought_begun": ("sum", F.col("bought")), "last_end": ("max", F.col("bought_end"))}
    lines = running(lines, ["user_id"], piece, along, totals)
    left = F.greatest(F.col("last_end") - F.col("place"), F.lit(0))
    bought = _amount(F.coalesce(F.col("bought_begun") - left, F.lit(0)))
    lines = kept(lines.filter(is_trip).withColumn("bought_used", bought))
    lines = running(lines, ["user_id"], piece, along, {"bought_before": ("max", F.col("bought_used"))}, before=True)
    by_bought = _amount(F.col("bought_used") - F.coalesce("bought_before", F.lit(0)))
    return lines.select(
        "user_id",
        "plate",
        "start_s",
        "end_s",
        F.col("minutes").cast("bigint").alias("minutes"),
        _amount(F.col("covered") - by_bought).alias("free_minutes"),
        by_bought.alias("bought_minutes"),
        _amount(F.col("minutes") - F.col("covered")).alias("paid_minutes"),
    )


def monthly_statements(ledger: DataFrame, vouchers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Trips, voucher minutes and spending of each account and UTC month with any of them.

    ``ledger`` is the result of ``voucher_ledger``. The balance is what is left
    of all vouchers at the end of the month. Missing dates count as year 1.
    """

    def monthly(rows: DataFrame, seconds: Column, *sums: Column) -> DataFrame:
        months = V.year_of_epoch_seconds(seconds).alias("year"), V.month_of_epoch_seconds(seconds).alias("month")
        return rows.select("*", *months).groupBy("user_id", "year", "month").agg(*sums)

    def instant(name: str) -> Column:
        return F.unix_seconds(V.or_zero_instant(F.col(name)))

    trips = monthly(
        ledger,
        F.col("start_s"),
        F.count("*").alias("reservations"),
        F.sum("minutes").alias("minutes"),
        F.sum(F.col("free_minutes") + F.col("bought_minutes")).alias("voucher_minutes"),
    )
    granted = F.coalesce(F.sum(F.when(F.col("value") > 0, _amount(F.col("value")))), F.lit(0))
    grants = monthly(vouchers, instant("granted_at"), granted.alias("granted_minutes"))
    bills = monthly(
        T.invoices_to_bills(invoices), instant("billed_at"), F.count("*").alias("invoices"), M.spent(F.sum("amount")).alias("total_spent")
    )
    parts = trips.unionByName(grants, allowMissingColumns=True).unionByName(bills, allowMissingColumns=True)
    by = ["user_id", "year", "month"]
    whole = parts.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in parts.columns if c not in by])
    # One row for each month: an account has few, however many trips it has.
    so_far = Window.partitionBy("user_id").orderBy("year", "month")
    sums = [F.sum(f"{name}_minutes").over(so_far).alias(f"{name}_so_far") for name in ("granted", "voucher")]
    # What follows from a month's other columns is worked out after the months went to their account's task.
    return whole.select("*", *sums).select(
        *by,
        F.col("reservations").cast("bigint"),
        F.col("minutes").cast("bigint"),
        *[_amount(F.col(c)).alias(c) for c in ("granted_minutes", "voucher_minutes")],
        _amount(F.col("minutes") - F.col("voucher_minutes")).alias("paid_minutes"),
        _amount(F.col("granted_so_far") - F.col("voucher_so_far")).alias("voucher_balance"),
        F.col("invoices").cast("bigint"),
        F.col("total_spent").cast("decimal(38,2)"),
    )
