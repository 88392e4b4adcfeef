"""Data-quality and per-car views of the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestats.functions import values as V
from ridestats.operators import transforms as T


def reservation_quality(reservations: DataFrame) -> DataFrame:
    """Per-account counts of suspect reservation rows.

    ``repeated`` is rows minus distinct rows (nulls equal). It is computed
    from a pre-aggregate of identical rows, which collapses copies map-side
    before the per-account total.
    """
    copies = reservations.groupBy("user_id", "plate", "start_s", "end_s").agg(
        F.count(F.lit(1)).alias("copies")
    )
    both = F.col("start_s").isNotNull() & F.col("end_s").isNotNull()
    mins = V.minutes(F.col("start_s"), F.col("end_s"))
    w = F.col("copies")

    def weighted(cond):
        return F.sum(F.when(cond, w).otherwise(0)).cast("bigint")

    return copies.groupBy("user_id").agg(
        F.sum(w).cast("bigint").alias("rows"),
        weighted(F.col("start_s").isNull()).alias("missing_start"),
        weighted(F.col("end_s").isNull()).alias("missing_end"),
        weighted(F.col("plate").isNull() | (F.col("plate") == "")).alias("empty_plate"),
        weighted(both & (mins == 0)).alias("zero_minutes"),
        weighted(both & (mins < 0)).alias("negative_minutes"),
        weighted(both & (mins > 1440)).alias("over_day"),
        (F.sum(w) - F.count(F.lit(1))).cast("bigint").alias("repeated"),
    )


def car_usage(reservations: DataFrame, threshold: int = V.TRIP_THRESHOLD_MINUTES) -> DataFrame:
    """Use of each car (exact plate text, '' included) across all accounts.

    Pre-aggregated per (plate, account) first, so a busy car's rows are
    combined map-side and its distinct accounts come from small rows.
    """
    m = T.with_minutes(reservations)
    trip = F.col("minutes") > F.lit(threshold)
    per_account = m.groupBy("plate", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(trip, F.col("minutes"))), F.lit(0)).alias("trip"),
        F.coalesce(F.sum(F.when(~trip, F.col("minutes"))), F.lit(0)).alias("payg"),
    )
    return per_account.groupBy("plate").agg(
        F.sum("n").cast("bigint").alias("total_reservations"),
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.sum("trip").cast("bigint").alias("trip_minutes"),
        F.sum("payg").cast("bigint").alias("payg_minutes"),
    )


def orphan_rows(users: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table, account) for accounts that have no profile in ``users``.

    Each table is counted per account first (map-side combine), so only one
    small row per account meets the anti-join with ``users``.
    """
    counts = None
    for source, df in tables.items():
        c = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "user_id", "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    known = users.select("user_id")
    return counts.join(known, "user_id", "left_anti").select("source", "user_id", "rows")
