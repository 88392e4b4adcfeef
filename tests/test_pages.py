"""Landed pages: the all-or-nothing feed rule, decoding rules and loaders."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import brute
import pytest
import support
from pyspark.sql import functions as F

from ridestats import schemas as S
from ridestats.operators import feeds as FD
from ridestats.operators import pages as P
from ridestats.sources.tables import read_table

# Every page body built in this file is made up for the test; some are
# deliberately malformed to exercise the decoding rules.
T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def _res_page(n, start=0):
    return json.dumps(
        [
            {"licencePlate": f"P{start + i}", "openCallSuccessfulTime": 1700000000 + i, "closeCallSuccessfulTime": 1700000600 + i}
            for i in range(n)
        ]
    )


def _inv_page(n):
    return json.dumps({"data": {"viewer": {"invoices": [{"date": "2026-10-13T17:23:53+02:00", "total": {"amount": 100 + i}} for i in range(n)]}}})


def _vou_page(n):
    items = [{"node": {"id": "v", "value": 15, "grantedAt": "2026-10-27T09:38:30.588091391Z"}} for _ in range(n)]
    return json.dumps({"data": {"viewer": {"creditVouchers": {"edges": items}}}})


ERRORS = '{"errors":[{"message":"x"}],"data":null}'

# (feed, pages as (cursor, status, body), complete, loaded rows)
CASES = [
    ("reservations", [(1, 200, _res_page(2)), (2, 200, _res_page(1, 2)), (3, 200, "[]")], True, 3),
    ("reservations", [(0, 200, _res_page(3)), (1, 200, _res_page(2)), (2, 200, _res_page(1, 2)), (3, 200, "[]")], True, 3),
    ("reservations", [(1, 200, _res_page(2)), (2, 200, "[]"), (3, 200, _res_page(5)), (4, 200, "[{")], True, 2),
    ("reservations", [(1, 200, _res_page(2)), (2, 200, "null")], True, 2),
    ("reservations", [(1, 200, "[]")], True, 0),
    ("reservations", [(1, 200, _res_page(2)), (3, 200, "[]")], False, 0),
    ("reservations", [(1, 200, _res_page(2)), (2, 200, _res_page(1))], False, 0),
    ("reservations", [(1, 200, _res_page(2)), (2, 200, "[{"), (3, 200, "[]")], False, 0),
    ("invoices", [(0, 200, _inv_page(10)), (10, 200, _inv_page(3)), (20, 200, _inv_page(2)), (30, 200, _inv_page(0))], True, 15),
    ("invoices", [(0, 200, _inv_page(10)), (5, 200, _inv_page(5)), (10, 200, _inv_page(0))], True, 10),
    ("invoices", [(0, 200, _inv_page(10)), (10, 500, "<html></html>"), (20, 200, _inv_page(0))], False, 0),
    ("invoices", [(0, 200, _inv_page(10)), (10, 200, ERRORS)], False, 0),
    ("vouchers", [(0, 200, _vou_page(20)), (1, 200, _vou_page(4)), (2, 200, _vou_page(0))], True, 24),
]


@pytest.mark.parametrize("case", range(len(CASES)))
def test_page_cases(spark, case):
    feed, pages, complete, n = CASES[case]
    rows = [(7, feed, c, s, b, T0 + dt.timedelta(seconds=i)) for i, (c, s, b) in enumerate(pages)]
    df = spark.createDataFrame(rows, S.API_PAGES)
    status = P.feed_status(P.check_pages(df)).collect()
    assert [(r["user_id"], r["feed"], r["complete"]) for r in status] == [(7, feed, complete)]
    loader = {"reservations": FD.load_reservation_feeds, "invoices": FD.load_invoice_feeds, "vouchers": FD.load_voucher_feeds}[feed]
    assert loader(P.check_pages(df)).count() == n


def _status(df):
    return P.feed_status(P.check_pages(df)).first()


def _doc_rows(spark, feed, bodies):
    rows = [(1, feed, c, 200, b, T0 + dt.timedelta(seconds=c)) for c, b in bodies]
    return spark.createDataFrame(rows, S.API_PAGES)


def test_decoding_rules(spark):
    end = (2, "[]")
    good = [
        '[{"LICENCEPLATE":"AB1","openCallSuccessfulTime":1,"closecallsuccessfultime":2,"extra":{"x":[1]}}]',
        '[null]',
        '[{"licencePlate":null}]',
        '[{}]',
    ]
    bad = [
        '[{"openCallSuccessfulTime":"17"}]',  # a number sent as text
        '[{"openCallSuccessfulTime":17.0}]',  # a fraction where an integer is due
        '[{"openCallSuccessfulTime":1e3}]',
        '{"licencePlate":"AB1"}',  # an object where a list is due
        "",
        "   ",
        '[{"licencePlate":"AB1"}',  # cut off
        "[1]",
        "[NaN]",
    ]
    for body in good:
        assert _status(_doc_rows(spark, "reservations", [(1, body), end]))["complete"], body
    for body in bad:
        assert not _status(_doc_rows(spark, "reservations", [(1, body), end]))["complete"], body
    loaded = FD.load_reservation_feeds(P.check_pages(_doc_rows(spark, "reservations", [(1, good[0]), end]))).collect()
    assert [tuple(r) for r in loaded] == [(1, "AB1", 1, 2)]


def test_instant_rules(spark):
    def complete(date):
        body = json.dumps({"data": {"viewer": {"invoices": [{"date": date, "total": {"amount": 1}}]}}})
        return _status(_doc_rows(spark, "invoices", [(0, body), (10, _inv_page(0))]))["complete"]

    assert complete("2026-10-13T17:23:53+02:00")
    assert complete("2026-10-27T09:38:30.588091391Z")
    assert complete(None)
    assert not complete("2026-10-13")
    assert not complete("2026-10-13 17:23:53")
    assert not complete("2026-02-30T10:00:00Z")
    assert not complete(12345)


def test_amounts_are_divided_once_and_exact(spark):
    body = json.dumps({"data": {"viewer": {"invoices": [{"total": {"amount": 2608.5}}, {"total": None}, {"date": None, "total": {"amount": -4095.67}}]}}})
    df = _doc_rows(spark, "invoices", [(0, body), (10, _inv_page(0))])
    got = sorted(str(r["amount"]) for r in FD.load_invoice_feeds(P.check_pages(df)).select("amount").collect())
    assert got == ["-40.9567", "0.0000", "26.0850"]
    zero = FD.load_invoice_feeds(P.check_pages(df)).select(F.unix_micros("billed_at")).distinct().collect()
    assert [r[0] for r in zero] == [brute.ZERO_MICROS]


def test_retry_replaces_failed_attempt(spark):
    rows = [
        (1, "reservations", 1, 500, None, T0),
        (1, "reservations", 1, 200, _res_page(2), T0 + dt.timedelta(hours=2)),
        (1, "reservations", 2, 200, "[]", T0 + dt.timedelta(seconds=1)),
        (1, "reservations", 2, 200, "[]", T0 + dt.timedelta(seconds=1)),  # landed twice
    ]
    df = spark.createDataFrame(rows, S.API_PAGES)
    assert _status(df)["complete"]
    assert FD.load_reservation_feeds(P.check_pages(df)).count() == 2
    attempts = {r["page_cursor"]: r["attempts"] for r in P.latest_page_attempts(df).collect()}
    assert attempts == {1: 2, 2: 2}


def test_conflicting_latest_rows_make_a_bad_page(spark):
    rows = [
        (1, "vouchers", 0, 200, _vou_page(1), T0),
        (1, "vouchers", 0, 200, _vou_page(2), T0),
        (1, "vouchers", 1, 200, _vou_page(0), T0 + dt.timedelta(seconds=1)),
    ]
    df = spark.createDataFrame(rows, S.API_PAGES)
    assert not _status(df)["complete"]
    outcomes = {r["page_cursor"]: r["outcome"] for r in P.classify_pages(P.check_pages(df)).collect()}
    assert outcomes == {0: "conflict", 1: "empty"}
    assert P.cut_at_first_empty_page(df, P.check_pages(df)).count() == 2


def _rows(spark, data_root, folder):
    pages = read_table(spark, os.path.join(data_root, folder), "api_pages")
    rows = [tuple(r) for r in pages.select("user_id", "feed", "page_cursor", "status", "body", F.unix_micros("fetched_at")).collect()]
    return pages, rows


def _same(df, expected):
    got = support.spark_rows(df)
    exp = collections.Counter(tuple(support._norm(x) for x in r) for r in expected)
    assert got == exp, support.diff(got, exp)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feeds_match_row_by_row_model(spark, data_root, folder):
    pages, rows = _rows(spark, data_root, folder)
    pm = brute.pages_model(rows)
    fm = brute.feeds_model(pm)
    checks = P.check_pages(pages)
    summary = P.feed_summary(checks)
    _same(P.feed_resume_points(checks), [(u, f, c, n) for (u, f), (c, n, _) in fm.items()])

    def outcome(k, p):
        e = fm[(k[0], k[1])][2]
        if p["idx"] is None or (e is not None and p["idx"] > e):
            return "ignored", None
        if p["conflict"]:
            return "conflict", None
        if p["status"] != 200:
            return "http_error", None
        if not p["decodes"]:
            return "undecodable", None
        if p["api_error"]:
            return "api_error", None
        return ("empty", 0) if not p["items"] else ("items", len(p["items"]))

    _same(P.classify_pages(checks), [k + outcome(k, p) + (p["latest"],) for k, p in pm.items()])
    _same(FD.load_reservation_feeds(checks, summary), brute.loaded_items(rows, "reservations"))
    _same(FD.load_invoice_feeds(checks, summary), [(u, t, a / 100) for (u, t, a) in brute.loaded_items(rows, "invoices")])
    _same(FD.load_voucher_feeds(checks, summary), brute.loaded_items(rows, "vouchers"))
    _same(FD.load_user_profiles(checks, summary), brute.loaded_items(rows, "user"))
    incomplete = {k for k, v in fm.items() if not v[0]}
    _same(P.quarantine_failed_feeds(pages, summary), [r for r in rows if (r[0], r[1]) in incomplete])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_summary_matches_model(spark, data_root, folder):
    pages, rows = _rows(spark, data_root, folder)
    fm = brute.feeds_model(brute.pages_model(rows))
    by_feed = collections.defaultdict(list)
    for r in rows:
        by_feed[(r[0], r[1])].append(r)
    expected = []
    for (u, f), rs in by_feed.items():
        per_cursor = collections.defaultdict(set)
        for r in rs:
            per_cursor[r[2]].add(r[5])
        expected.append(
            (
                u,
                f,
                len(rs),
                len(per_cursor),
                sum(1 for v in per_cursor.values() if len(v) > 1),
                sum(1 for r in rs if r[3] != 200),
                min(r[5] for r in rs),
                max(r[5] for r in rs),
                fm[(u, f)][0],
            )
        )
    checks = P.check_pages(pages)
    _same(P.feed_landing_summary(checks, P.feed_summary(checks)), expected)
