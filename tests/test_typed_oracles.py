"""Each typed-table job equals its DuckDB statement over the same tables."""

from __future__ import annotations

import os

import pytest
import support

from ridestats.plans import typed

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(typed) if n.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(typed, name)(spark, path)
    got = support.spark_rows(df)
    cols, expected = support.duckdb_rows(getattr(typed, name.upper() + "_SQL"), path)
    assert df.columns == cols
    assert got == expected, support.diff(got, expected)


def test_approx_unique_cars_within_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    exact = {r[0]: r[1] for r in typed.unique_cars(spark, path).collect()}
    approx = {r[0]: r[1] for r in typed.approx_unique_cars(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for user, n in exact.items():
        est = approx[user]
        assert est >= 0
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n), (user, n, est)
    fleet_exact = typed.fleet_unique_cars(spark, path).first()[0]
    fleet_est = typed.approx_fleet_unique_cars(spark, path).first()[0]
    assert abs(fleet_est - fleet_exact) <= 0.05 * fleet_exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_months_add_up_to_years(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    per_year = {(r[0], r[1]): r[2] for r in typed.minutes_per_year(spark, path).collect()}
    summed: dict = {}
    for user, year, month, minutes in typed.minutes_per_month(spark, path).collect():
        assert 1 <= month <= 12
        summed[(user, year)] = summed.get((user, year), 0) + minutes
    assert summed == per_year
