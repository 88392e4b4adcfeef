"""Totals over all rows of a group up to each row, with many tasks for one group.

A window over a whole group would put an account that holds a third of all rows
into one task. Here each group is cut into slices along its order. A first window
works within the slices, a second one over one row for each slice, and a row's
total combines both. That sends the rows once more for each slice and total, so it
pays for large groups only: ``large_groups`` names them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One task takes a group of up to so many rows whole, and at most so many larger groups are named.
LARGE_ROWS, MOST_LARGE = 100_000, 10_000

#: For each aggregate, how totals of two parts combine.
COMBINE = {
    "sum": lambda a, b: F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b),
    "min": F.least,
    "max": F.greatest,
}


def large_groups(keys: DataFrame) -> list:
    """The values that more than ``LARGE_ROWS`` rows of the only column of ``keys`` hold.

    If there are more than ``MOST_LARGE``, those with the most rows. So the list
    stays short, and any other value has few rows or a tiny share of all.
    """
    (name,) = keys.columns
    counts = keys.groupBy(name).agg(F.count("*").alias("_rows")).filter(F.col(name).isNotNull() & (F.col("_rows") > LARGE_ROWS))
    return [row[0] for row in counts.orderBy(F.desc("_rows")).limit(MOST_LARGE).collect()]


def running(
    rows: DataFrame,
    group: Sequence[str],
    slices: Column | None,
    order: Sequence[str | Column],
    totals: dict[str, tuple[str, Column]],
    before: bool = False,
) -> DataFrame:
    """``rows`` with the columns ``totals``: an aggregate (sum, min or max) and its column by name.

    ``slices`` rises with ``order``, and rows that are equal in ``order`` share
    a slice. Without ``slices``, one task takes each group whole. With ``before``,
    a row's own value doesn't count. A total without any value is null. The columns
    of ``group`` are never null.
    """
    frame = Window.unboundedPreceding, -1 if before else 0
    if slices is None:
        whole = Window.partitionBy(*group).orderBy(*order).rowsBetween(*frame)
        return rows.select("*", *[getattr(F, f)(c).over(whole).alias(name) for name, (f, c) in totals.items()])
    keys = [*group, "_slice"]
    cut = rows.withColumn("_slice", slices)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)
    own = cut.select("*", *[getattr(F, f)(c).over(within).alias(f"_{name}") for name, (f, c) in totals.items()])
    by_slice = cut.groupBy(*keys).agg(*[getattr(F, f)(c).alias(name) for name, (f, c) in totals.items()])
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    by_slice = by_slice.select(*keys, *[getattr(F, f)(name).over(earlier).alias(name) for name, (f, _) in totals.items()])
    both = own.join(by_slice, keys)
    return both.select(*rows.columns, *[COMBINE[f](F.col(f"_{name}"), F.col(name)).alias(name) for name, (f, _) in totals.items()])
