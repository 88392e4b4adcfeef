"""Hand-worked cases for the usage metrics: truncation, thresholds, years, zeros."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridestats import schemas as S
from ridestats.operators import metrics as M
from ridestats.operators import reports as R
from ridestats.operators import transforms as T

RESERVATIONS = [
    (1, "ZZ9", 1700000000, 1700000059),  # 0 minutes: still a reservation and a car
    (1, "AA1", 1700000000, 1700000060),  # 1 minute, the shortest counted ride
    (1, "AA1", 1700000000, 1700007259),  # 120 minutes, the longest payg
    (1, "aa1", 1700000000, 1700007260),  # 121 minutes, the shortest trip; case matters
    (1, "BB2", 1700000000, 1699999941),  # -59 s truncates to 0
    (1, "BB2", 1700000000, 1699999881),  # -119 s is -1 minute, kept
    (1, "BB2", 1704065400, 1704069000),  # starts 2023-12-31 23:30 UTC
    (1, None, None, None),  # the empty plate is a car
    (1, "CC3", 1650000000, 1650000600),  # an earlier year
    (2, "DD4", 1700000000, None),  # missing end
    (2, "DD4", None, 1700000000),  # missing start lands in 1970
    (3, "AA1", 1650000000, 1650000030),  # a year with only zero rows is absent
    (3, "AA1", 1700000000, 1700000060),
    (3, "AA1", 1700000060, 1700000000),  # cancels the previous row
]
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
INVOICES = [(1, T0, Decimal(v)) if v is not None else (1, T0, None) for v in ("12550", "99", "-500", None)] + [
    (2, T0, Decimal("10")),
    (2, T0, Decimal("20")),
]
VOUCHERS = [(1, T0, Decimal(v)) for v in ("40", "40.5", "15", "15", "100", "0", "-5")] + [(3, T0, Decimal("41"))]
USERS = [(u, f"REF{u}", None, None, None) for u in (1, 2, 3, 4)]


@pytest.fixture
def tables(spark):
    return (
        spark.createDataFrame(USERS, S.USERS),
        spark.createDataFrame(RESERVATIONS, S.RESERVATIONS),
        spark.createDataFrame(INVOICES, S.INVOICES),
        spark.createDataFrame(VOUCHERS, S.VOUCHERS),
    )


def _report(users, res, inv, vou, **kw):
    df = R.usage_report_from_invoices(users, res, inv, vou, **kw)
    return {r["user_id"] if "user_id" in r else None: r for r in (x.asDict(True) for x in df.collect())}


def _series(rows):
    return [(x["year"], x["minutes"]) for x in rows]


def test_usage_report_utc(tables):
    rep = _report(*tables)
    assert set(rep) == {1, 2, 3, 4}
    one = rep[1]
    assert (one["total_reservations"], one["unique_cars"], one["trip_minutes"], one["payg_minutes"]) == (9, 6, 121, 190)
    assert _series(one["minutes_per_year"]) == [(2022, 10), (2023, 301)]
    assert (one["total_invoices"], one["total_vouchers"]) == (4, 7)
    assert one["total_spent"] == Decimal("121.49")
    assert (one["free_minutes"], one["bought_minutes"]) == (Decimal("65"), Decimal("140.5"))
    two = rep[2]
    assert (two["trip_minutes"], two["payg_minutes"]) == (28333333, -28333333)
    assert _series(two["minutes_per_year"]) == [(1970, 28333333), (2023, -28333333)]
    assert two["total_spent"] == Decimal("0.30")
    three = rep[3]
    assert _series(three["minutes_per_year"]) == [(2023, 0)]
    assert (three["total_vouchers"], three["bought_minutes"]) == (1, Decimal("41"))
    four = rep[4]
    assert four["total_reservations"] == 0 and four["minutes_per_year"] == []
    assert four["total_spent"] == Decimal("0.00")


def test_usage_report_copenhagen(tables):
    rep = _report(*tables, tz="Europe/Copenhagen")
    assert _series(rep[1]["minutes_per_year"]) == [(2022, 10), (2023, 241), (2024, 60)]


def test_fleet_counts_a_shared_car_once(tables):
    _, res, inv, vou = tables
    fleet = R.usage_report(None, res, T.invoices_to_bills(inv), vou, by=()).collect()
    assert len(fleet) == 1
    assert fleet[0]["unique_cars"] == 7
    assert fleet[0]["total_reservations"] == len(RESERVATIONS)


def test_fleet_report_of_empty_tables_is_one_zero_row(spark):
    empty = [spark.createDataFrame([], s) for s in (S.RESERVATIONS, S.BILLS, S.VOUCHERS)]
    rows = R.usage_report(None, *empty, by=()).collect()
    assert len(rows) == 1
    assert rows[0]["total_reservations"] == 0 and rows[0]["minutes_per_year"] == []


def test_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1, "X", 0, s) for s in (119, -59, -119, 60, -60, 7259, 7260)], S.RESERVATIONS)
    got = [r["minutes"] for r in T.with_minutes(df).collect()]
    assert got == [1, 0, -1, 1, -1, 120, 121]


def test_thresholds_are_strict(spark, tables):
    _, res, _, vou = tables
    tariffs = {(r["end_s"] - r["start_s"]): r["tariff"] for r in T.with_tariff(res.filter(F.col("user_id") == 1).filter(F.col("plate").isin("AA1", "aa1"))).collect()}
    assert tariffs[7259] == "payg" and tariffs[7260] == "trip"
    kinds = {r["value"]: r["kind"] for r in T.with_voucher_kind(vou).collect()}
    assert kinds[Decimal("40")] == "free" and kinds[Decimal("40.5")] == "bought"


def test_split_sums_agree_with_totals(tables):
    _, res, _, vou = tables
    summary = {r["user_id"]: r for r in R.reservation_summary(res).collect()}
    for user, row in summary.items():
        assert row["trip_minutes"] + row["payg_minutes"] == sum(x["minutes"] for x in row["minutes_per_year"])
    vm = {r["user_id"]: r for r in M.voucher_minutes(vou).collect()}
    assert vm[1]["free_minutes"] + vm[1]["bought_minutes"] == sum(Decimal(v) for v in ("40", "40.5", "15", "15", "100", "0", "-5"))


def test_account_row_equals_run_on_account_alone(tables):
    users, res, inv, vou = tables
    whole = _report(users, res, inv, vou)
    for user in (1, 2, 3):
        alone = _report(*(t.filter(F.col("user_id") == user) for t in (users, res, inv, vou)))
        assert alone[user] == whole[user]


def test_result_does_not_depend_on_partitioning(tables):
    users, res, inv, vou = tables
    a = _report(users, res, inv, vou)
    b = _report(users, res.repartition(7), inv.repartition(3), vou.repartition(5))
    assert a == b
