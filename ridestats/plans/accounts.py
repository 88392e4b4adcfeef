"""Jobs behind an account's statement, and findings across accounts.

Jobs that build on a stored intermediate table write it under ``out_dir``, by
default a new work folder, and read it from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridestats.operators import history as H
from ridestats.operators import ledger as L
from ridestats.operators import metrics as M
from ridestats.operators import trips as TR
from ridestats.session import work_dir
from ridestats.sources.tables import read_table, write_table


def _written(spark: SparkSession, rows: DataFrame, out_dir: str, name: str) -> DataFrame:
    path = os.path.join(out_dir, name)
    write_table(rows, path)
    return spark.read.parquet(path)


def voucher_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which minutes of each trip free and bought vouchers covered, and which were left to pay."""
    return L.voucher_ledger(read_table(spark, data_dir, "reservations"), read_table(spark, data_dir, "vouchers"))


def monthly_statements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each account's monthly statement; ``out_dir`` gets the ledger behind it and the statements."""
    out = out_dir or work_dir(spark, "monthly_statements")
    ledger = _written(spark, voucher_ledger(spark, data_dir), out, "voucher_ledger")
    vouchers, invoices = (read_table(spark, data_dir, name) for name in ("vouchers", "invoices"))
    return _written(spark, L.monthly_statements(ledger, vouchers, invoices), out, "monthly_statements")


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each account's profile with the time it was valid."""
    return H.profile_history(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "api_pages"))


def reservation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reservation with the account profile that was valid when it started."""
    return H.reservation_profiles(read_table(spark, data_dir, "reservations"), profile_history(spark, data_dir))


def feed_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every moment at which a landed feed became complete, or stopped being complete."""
    return H.feed_status_history(read_table(spark, data_dir, "api_pages"))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reservations that held the same car at the same moment, to find wrong times or plates."""
    return TR.overlapping_trips(read_table(spark, data_dir, "reservations"))


def tariff_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where trip lengths themselves divide into short and long ones in each year."""
    return TR.tariff_threshold_fit(read_table(spark, data_dir, "reservations"))


def approx_cars_by_years(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate distinct cars of each account over any span of years, from summaries kept in ``out_dir``."""
    out = out_dir or work_dir(spark, "approx_cars_by_years")
    summaries = M.car_summaries(read_table(spark, data_dir, "reservations"))
    return M.cars_by_years(_written(spark, summaries, out, "car_summaries"))
