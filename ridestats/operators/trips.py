"""Findings across all reservations: overlapping trips, and where trip lengths divide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestats.functions import values as V
from ridestats.operators.ledger import SLICE_SECONDS, finished_trips
from ridestats.operators.running import running


def overlapping_trips(reservations: DataFrame) -> DataFrame:
    """Reservations that held a car while others did, with the number of those others.

    Trips without a plate or a time, or that don't end after their start, are
    left out, and equal rows are one trip. Of all trips of the car, those
    overlap that began before this one's end and didn't end by its start. Both
    are running counts, so pairs are never formed.
    """
    trip = ["user_id", "plate", "start_s", "end_s"]
    usable = (F.col("plate") != "") & (F.col("start_s") != 0) & (F.col("end_s") != 0) & (F.col("end_s") > F.col("start_s"))
    moments = (
        reservations.filter(usable)
        .select(*trip)
        .distinct()
        .select("*", F.explode(F.array(F.struct(F.col("start_s").alias("at"), F.lit(True).alias("begins")), F.struct(F.col("end_s").alias("at"), F.lit(False).alias("begins")))).alias("m"))
        .select(*trip, "m.at", "m.begins")
    )
    # At one moment ends come first: a trip that begins as another ends doesn't overlap it.
    counts = {"begun": ("sum", F.col("begins").cast("bigint")), "ended": ("sum", (~F.col("begins")).cast("bigint"))}
    counted = running(moments, ["plate"], F.floor(F.col("at") / SLICE_SECONDS), ["at", "begins"], counts)
    others = F.sum(F.when(F.col("begins"), -F.coalesce("ended", F.lit(0))).otherwise(F.col("begun"))) - 1
    return counted.groupBy(*trip).agg(others.cast("bigint").alias("overlaps")).filter("overlaps > 0")


def tariff_threshold_fit(reservations: DataFrame, tz: str = "UTC") -> DataFrame:
    """The length in minutes that divides each year's finished trips best into short and long ones.

    Best means the least spread of log-lengths within both classes. Trips are
    counted by year and length first, so windows hold a row for each length
    that occurs.
    """
    year = V.year_of_epoch_seconds(F.col("start_s"), tz).alias("year")
    lengths = finished_trips(reservations).groupBy(year, "minutes").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("year")
    up_to = whole.orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0)
    log, n = F.log(F.col("minutes").cast("double")), F.col("n")
    # Distances from the year's mean keep the sums of squares exact enough to compare.
    centred = lengths.withColumn("x", log - F.sum(log * n).over(whole) / F.sum(n).over(whole))
    sums = {"n": n, "x": F.col("x") * n, "xx": F.col("x") ** 2 * n}
    sums = centred.select(
        "year",
        "minutes",
        *[F.sum(c).over(up_to).alias(f"short_{name}") for name, c in sums.items()],
        *[F.sum(c).over(whole).alias(f"all_{name}") for name, c in sums.items()],
    )
    long_n, long_x = F.col("all_n") - F.col("short_n"), F.col("all_x") - F.col("short_x")
    within = F.col("all_xx") - F.col("short_x") ** 2 / F.col("short_n") - long_x**2 / long_n
    fits = sums.filter(long_n > 0).withColumn("within", within).withColumn("least", F.min("within").over(whole))
    best = fits.filter(F.col("within") <= F.col("least") + 1e-9 * F.abs("least"))
    chosen = F.min(F.struct("minutes", "short_n", "all_n", "least", "all_xx")).alias("best")
    return best.groupBy("year").agg(chosen).select(
        "year",
        F.col("best.minutes").alias("threshold"),
        F.col("best.short_n").alias("payg_reservations"),
        (F.col("best.all_n") - F.col("best.short_n")).alias("trip_reservations"),
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - F.col("best.least") / F.col("best.all_xx"))).alias("explained"),
    )
