"""Damaged documents and numbers out of range, beside accounts that are fine."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridestats import schemas as S
from ridestats.functions import json_docs as J
from ridestats.functions import values as V
from ridestats.operators import feeds as FD
from ridestats.operators import pages as P
from ridestats.operators import reports as R

ITEM = '{"licencePlate":"AB12345","openCallSuccessfulTime":1700000000,"closeCallSuccessfulTime":1700000600}'

# All texts are made up for these tests; the broken ones are damaged on purpose.
LISTS = {
    f"[{ITEM}]": True,
    "[]": True,
    " null ": True,
    "[]}": False,
    '[],"x":1': False,
    '[]],"x":[[]': False,
    f"[{ITEM}]}}garbage": False,
    f"[{ITEM}] []": False,
    f'null,"d":[{ITEM}]': False,
    f'null],"~document":[[{ITEM}]': False,
    '[]],"~end":1}': False,
    "": False,
    "{}": False,
    f"[{ITEM}": False,
}
OBJECTS = {
    '{"bills":[],"vouchers":[]}': True,
    '{"bills":null}': True,
    "null": True,
    "{}}": False,
    '{},"x":1': False,
    '{}],"x":[{}': False,
    '{"bills":[],"vouchers":[]}{"bills":[]}': False,
    "[]": False,
}


@pytest.mark.parametrize(
    ("schema", "keys", "cases"),
    [(S.RESERVATIONS_DOC, S.RESERVATION_KEYS, LISTS), (S.FINANCIALS_DOC, S.FINANCIAL_KEYS, OBJECTS)],
)
def test_only_whole_documents_decode(spark, schema, keys, cases):
    texts = spark.createDataFrame([(t,) for t in cases], "text string")
    parsed = texts.select("text", J.decode(F.col("text"), schema, keys).alias("p"))
    found = {r["text"]: r["ok"] for r in parsed.select("text", J.decoded_ok(F.col("p")).alias("ok")).collect()}
    assert found == cases


def page(user, feed, cursor, body):
    return (user, feed, cursor, 200, body, dt.datetime(2026, 11, 20, 12))


def invoices(amount):
    return '{"data":{"viewer":{"invoices":[{"date":"2026-01-01T00:00:00Z","total":{"amount":%s}}]}}}' % amount


NO_INVOICES = '{"data":{"viewer":{"invoices":[]}}}'


def test_amount_out_of_range_holds_back_one_account(spark):
    amounts = {1: "12345", 2: "1e16", 3: "1e17", 4: "1e21", 5: "9e15"}
    rows = [page(u, "invoices", 0, invoices(a)) for u, a in amounts.items()]
    rows += [page(u, "invoices", 10, NO_INVOICES) for u in amounts]
    checks = P.check_pages(spark.createDataFrame(rows, S.API_PAGES))
    assert {r["user_id"] for r in FD.load_invoice_feeds(checks).collect()} == {1, 5}
    outcomes = {(r["user_id"], r["page_cursor"]): r["outcome"] for r in P.classify_pages(checks).collect()}
    assert [outcomes[u, 0] for u in amounts] == ["items", "undecodable", "undecodable", "undecodable", "items"]


def test_amounts_keep_every_digit_and_text_is_no_number(spark):
    amounts = {1: "1234567890123456.78", 2: "-0.005", 3: '"12"', 4: "null", 5: "true"}
    rows = [page(u, "invoices", 0, invoices(a)) for u, a in amounts.items()]
    rows += [page(u, "invoices", 10, NO_INVOICES) for u in amounts]
    checks = P.check_pages(spark.createDataFrame(rows, S.API_PAGES))
    found = {r["user_id"]: str(r["amount_minor"]) for r in FD.load_invoice_feeds_minor(checks).collect()}
    assert found == {1: "1234567890123456.78", 2: "-0.01", 4: "0.00"}


def test_repeated_items_with_a_repeated_field(spark):
    items = '[{"reservationId":7,"ReservationID":8},{"reservationId":8},{"reservationId":"8"},{"reservationId":1.5},{}]'
    edges = '{"data":{"viewer":{"creditVouchers":{"edges":[%s]}}}}'
    rows = [page(1, "reservations", 1, items), page(1, "reservations", 2, "[]")]
    rows += [page(1, "vouchers", 0, edges % '{"node":{"id":"a"}},{"node":{"ID":"a"}},{"node":{"id":5}}')]
    rows += [page(1, "vouchers", 1, edges % "")]
    pages = spark.createDataFrame(rows, S.API_PAGES)
    found = {tuple(r) for r in FD.repeated_feed_items(pages, P.check_pages(pages)).collect()}
    assert found == {(1, "reservations", 5, 3, 1, 1), (1, "vouchers", 3, 1, 1, 1)}


def test_damaged_first_page_does_not_complete_a_feed(spark):
    rows = [page(1, "reservations", 1, "[]}"), page(2, "reservations", 1, f"[{ITEM}]"), page(2, "reservations", 2, "[]")]
    status = P.feed_status(P.check_pages(spark.createDataFrame(rows, S.API_PAGES)))
    assert {r["user_id"]: r["complete"] for r in status.collect()} == {1: False, 2: True}


def test_far_off_reservation_times_still_count(spark):
    far = 1_700_000_000_000_000
    rows = [(1, "A", far, far + 600), (1, "A", 1_700_000_000, 1_700_000_600), (2, "B", -(2**63), 2**63 - 1)]
    summary = R.reservation_summary(spark.createDataFrame(rows, S.RESERVATIONS))
    found = {r["user_id"]: r for r in summary.collect()}
    assert found[1]["total_reservations"] == 2 and found[1]["payg_minutes"] == 20
    assert [tuple(e) for e in found[1]["minutes_per_year"]] == [(2023, 10), (year_by_hand(far), 10)]
    assert found[2]["trip_minutes"] == (2**64 - 1) // 60


def year_by_hand(seconds: int) -> int:
    """The calendar repeats every 400 years."""
    cycles, rest = divmod(seconds, 400 * 31_556_952)
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=rest)).year + 400 * cycles


def test_every_start_has_its_calendar_year(spark):
    known = {1_600_000_000_000: 52671, 253_402_300_799: 9999, 253_402_300_800: 10000, -62_135_596_801: 0, 1_609_459_199: 2020}
    seconds = [*known, 0, -1, -(10**13), 10**13 + 7, -62_167_219_201, 6 * 10**16]
    rows = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    columns = [V.year_of_epoch_seconds(F.col("s"), tz).alias(tz) for tz in ("UTC", "Europe/Copenhagen")]
    found = {r["s"]: r for r in rows.select("s", *columns).collect()}
    assert {s: r["UTC"] for s, r in found.items()} == {s: year_by_hand(s) for s in seconds}
    assert all(found[s]["UTC"] == year for s, year in known.items())
    assert [found[s]["Europe/Copenhagen"] for s in (253_402_300_799, 1_609_459_199, 0)] == [10000, 2021, 1970]
    beyond = spark.createDataFrame([(2**63 - 1,), (-(2**63),)], "s bigint").select(V.year_of_epoch_seconds(F.col("s")).alias("y"))
    assert [r["y"] for r in beyond.collect()] == [None, None]


def test_reservations_are_read_once(spark, data_root):
    reservations = spark.read.parquet(f"{data_root}/sf0.001/reservations.parquet")
    plan = R.reservation_summary(reservations)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
