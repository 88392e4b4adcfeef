"""The voucher ledger and statements against a model that works trip by trip. All rows are made up."""

from __future__ import annotations

import collections
import datetime as dt
import random
import re
from decimal import Decimal

import pytest
import support

from ridestats import schemas as S
from ridestats.operators import ledger as L
from ridestats.operators import running as R

DAY = 86_400
START = 1_700_000_000
LEDGER = (
    "user_id bigint, plate string, start_s bigint, end_s bigint, minutes bigint, "
    "free_minutes decimal(38,4), bought_minutes decimal(38,4), paid_minutes decimal(38,4)"
)


def ledger_by_hand(trips: list[tuple], vouchers: list[tuple]) -> list[tuple]:
    left = collections.defaultdict(list)
    for user, granted_at, value in vouchers:
        if value is not None and value > 0:
            left[user].append([granted_at.timestamp() if granted_at else float("-inf"), value, value])
    for held in left.values():
        held.sort(key=lambda v: v[:2])
    out = []
    for user, plate, start, end in sorted(trips, key=lambda t: (t[0], t[2] or 0, t[3] or 0, t[1] or "")):
        if not start or not end or end - start < 60:
            continue
        minutes = (end - start) // 60
        paid, free, bought = Decimal(minutes), Decimal(0), Decimal(0)
        for voucher in left[user]:
            if voucher[0] <= start:
                used = min(paid, voucher[2])
                voucher[2] -= used
                paid -= used
                free, bought = (free, bought + used) if voucher[1] > 40 else (free + used, bought)
        out.append((user, plate or "", start, end, minutes, free, bought, paid))
    return out


def rows(seed: int, trips: int, vouchers: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    drives, grants = [(1, "A", None, START), (1, "A", START, 0), (3, None, START, START + 600)], [(1, None, Decimal("12.5"))]
    for _ in range(trips):
        start = START + rng.randrange(0, 300 * DAY, 7200)
        drives.append((rng.randint(1, 2), rng.choice(["A", "b", None]), start, start + rng.randint(-100, 20_000)))
    for _ in range(vouchers):
        at = dt.datetime.fromtimestamp(START + rng.randrange(-DAY, 300 * DAY, 7200) + rng.choice([0, 0, 0.5]), dt.timezone.utc)
        grants.append((rng.randint(1, 4), at, rng.choice([None, Decimal("-3"), *map(Decimal, ("40", "40.5", "12.5", "300"))])))
    return drives + drives[:20], grants + grants[:5]


@pytest.mark.parametrize("large_rows", [0, 75, 100_000])
@pytest.mark.parametrize("seed,trips,vouchers", [(1, 150, 60), (2, 60, 200), (3, 0, 3)])
def test_ledger_equals_trip_by_trip_model(spark, monkeypatch, seed, trips, vouchers, large_rows):
    monkeypatch.setattr(L, "PIECE_MINUTES", 700)
    monkeypatch.setattr(R, "LARGE_ROWS", large_rows)
    drives, grants = rows(seed, trips, vouchers)
    reservations, granted = spark.createDataFrame(drives, S.RESERVATIONS), spark.createDataFrame(grants, S.VOUCHERS)
    found, expected = support.spark_rows(L.voucher_ledger(reservations, granted)), ledger_by_hand(drives, grants)
    wanted = collections.Counter(tuple(support._norm(x) for x in r) for r in expected)
    assert found == wanted, support.diff(found, wanted)


def test_statements_add_up(spark):
    drives, grants = rows(5, 80, 40)
    bills = [(2, dt.datetime(2024, 1, 31, 23, 59, tzinfo=dt.timezone.utc), Decimal("1050.50")), (9, None, Decimal("-200")), (9, None, None)]
    reservations, granted = spark.createDataFrame(drives, S.RESERVATIONS), spark.createDataFrame(grants, S.VOUCHERS)
    ledger = L.voucher_ledger(reservations, granted)
    found = L.monthly_statements(ledger, granted, spark.createDataFrame(bills, S.INVOICES)).collect()
    months = collections.defaultdict(lambda: [0, 0, Decimal(0), Decimal(0), Decimal(0), 0, Decimal(0)])
    for user, _, start, _, minutes, free, bought, paid in ledger_by_hand(drives, grants):
        at = dt.datetime.fromtimestamp(start, dt.timezone.utc)
        months[user, at.year, at.month] = [a + b for a, b in zip(months[user, at.year, at.month], [1, minutes, 0, free + bought, paid, 0, 0])]
    for user, at, value in grants:
        months[user, at.year if at else 1, at.month if at else 1][2] += max(value or 0, Decimal(0))
    for key, spent, count in (((2, 2024, 1), Decimal("10.50"), 1), ((9, 1, 1), Decimal("-2"), 2)):
        months[key][5:] = [count, spent]
    balance, expected = collections.Counter(), set()
    for (user, year, month), (trips, minutes, granted_, used, paid, invoices, spent) in sorted(months.items()):
        balance[user] += granted_ - used
        expected.add((user, year, month, trips, minutes, granted_, used, paid, balance[user], invoices, spent))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert min(r["voucher_balance"] for r in found) >= 0


def test_each_pass_reads_the_one_before_it_not_the_tables_again(spark):
    trips = spark.createDataFrame([(1, "A", 600, 1200)], S.RESERVATIONS)
    vouchers = spark.createDataFrame([(1, None, Decimal(5))], S.VOUCHERS)
    ledger = L.voucher_ledger(trips, vouchers)
    assert [(r["free_minutes"], r["paid_minutes"]) for r in ledger.collect()] == [(5, 5)]
    assert ledger._jdf.queryExecution().optimizedPlan().collectLeaves().size() <= 2


def test_large_groups_are_few_and_named(spark, monkeypatch):
    keys = spark.createDataFrame([(1,)] * 5 + [(2,)] * 4 + [(3,)] * 3 + [(None,)] * 9, "user_id bigint")
    monkeypatch.setattr(R, "LARGE_ROWS", 3)
    assert sorted(R.large_groups(keys)) == [1, 2]
    monkeypatch.setattr(R, "MOST_LARGE", 1)
    assert R.large_groups(keys) == [1]


@pytest.mark.parametrize("large_rows", [0, 100_000])
def test_rows_without_an_account_are_left_out(spark, monkeypatch, large_rows):
    monkeypatch.setattr(R, "LARGE_ROWS", large_rows)
    trips = spark.createDataFrame([(None, "A", 600, 1200), (1, None, 600, 1200)], "user_id bigint, plate string, start_s bigint, end_s bigint")
    vouchers = spark.createDataFrame([(None, None, Decimal(5)), (1, None, None)], "user_id bigint, granted_at timestamp, value decimal(20,4)")
    assert [tuple(r) for r in L.voucher_ledger(trips, vouchers).collect()] == [(1, "", 600, 1200, 10, 0, 0, 10)]


def test_accounts_are_sent_to_their_task_once(spark):
    reservations, granted = (spark.createDataFrame(*x) for x in zip(rows(7, 50, 20), (S.RESERVATIONS, S.VOUCHERS)))
    ledger = L.voucher_ledger(reservations, granted)
    plan = ledger._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    # By time and along the line of minutes: each sort holds all rows of the task.
    assert plan.count("Sort [") == 2, plan


def test_repeated_trips_share_what_is_left(spark):
    trips = [(user, "A", START, START + 600) for user in range(40) for _ in range(9)]
    vouchers = [(user, None, value) for user in range(40) for value in (Decimal(25), Decimal(45))]
    ledger = L.voucher_ledger(spark.createDataFrame(trips, S.RESERVATIONS), spark.createDataFrame(vouchers, S.VOUCHERS))
    found = collections.Counter((r["free_minutes"], r["bought_minutes"], r["paid_minutes"]) for r in ledger.collect())
    assert found == {(10, 0, 0): 80, (5, 5, 0): 40, (0, 10, 0): 160, (0, 0, 10): 80}


def test_months_go_to_their_account_without_derived_columns(spark):
    ledger = spark.createDataFrame([(1, "A", START, START + 600, 10, Decimal(4), Decimal(0), Decimal(6))], LEDGER)
    statements = L.monthly_statements(ledger, spark.createDataFrame([], S.VOUCHERS), spark.createDataFrame([], S.INVOICES))
    plan = statements._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+L, \d+\).*\n[ :+-]*HashAggregate", plan), plan
    assert [tuple(r)[3:9] for r in statements.collect()] == [(1, 10, 0, 4, 6, -4)]
