"""Cached documents: decoding, conversion, cache-first loading and round trips."""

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
from ridestats.operators import cache as C
from ridestats.operators import transforms as T
from ridestats.sources.snapshots import scan_snapshots, write_snapshots
from ridestats.sources.tables import read_table

# Every cached document and page built in this file is made up for the
# test; some are deliberately broken to exercise the decoding rules.
M0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def _same(df, expected):
    got = support.spark_rows(df)
    exp = collections.Counter(tuple(support._norm(x) for x in r) for r in expected)
    assert got == exp, support.diff(got, exp)


def _cache_rows(spark, data_root, folder):
    cache = read_table(spark, os.path.join(data_root, folder), "cache_files")
    rows = [tuple(r) for r in cache.select("user_id", "file_name", "doc", F.unix_micros("modified_at")).collect()]
    return cache, rows


def _items(rows, kind):
    out = []
    for u, f, d, _ in rows:
        try:
            r = brute.decode_cache(f, d)
        except brute.Bad:
            continue
        if r and kind in r:
            out += [(u,) + x for x in r[kind]]
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cache_documents_match_row_by_row_model(spark, data_root, folder):
    cache, rows = _cache_rows(spark, data_root, folder)
    decoded = C.decode_cache_files(cache)
    _same(C.classify_cache_files(decoded), [(u, f) + brute.classify_cache(f, d) + (m,) for u, f, d, m in rows])
    _same(C.convert_reservation_cache(decoded), _items(rows, "reservations"))
    _same(C.convert_bill_cache(decoded), _items(rows, "bills"))
    _same(C.convert_voucher_cache(decoded), _items(rows, "vouchers"))


def test_cache_document_cases(spark):
    docs = [
        (1, "reservations.json", "null"),  # a hit without rows
        (2, "reservations.json", ""),  # empty file
        (3, "reservations.json", '[{"licencePlate":"A","openCallSuccessfulTime":1,"closeCallSuccessfulTime":2}'),  # cut off
        (4, "financials.json", '{"bills":null,"vouchers":[{"value":40.5,"grantedAt":"2024-01-01T00:00:00Z"}]}'),
        (5, "financials.json", '{"bills":[{"date":"0001-01-01T00:00:00Z","amount":125.5}],"vouchers":[]}'),
        (6, "notes.txt", "[]"),
        (7, "reservations.json", "[] trailing"),
    ]
    df = C.decode_cache_files(spark.createDataFrame([(u, f, d, M0) for u, f, d in docs], S.CACHE_FILES))
    got = {r["user_id"]: (r["outcome"], r["reservations"], r["bills"], r["vouchers"]) for r in C.classify_cache_files(df).collect()}
    assert got == {
        1: ("null", 0, None, None),
        2: ("undecodable", None, None, None),
        3: ("undecodable", None, None, None),
        4: ("items", None, 0, 1),
        5: ("items", None, 1, 0),
        6: ("unknown", None, None, None),
        7: ("undecodable", None, None, None),
    }
    bills = C.convert_bill_cache(df).select("user_id", "amount", F.unix_micros("billed_at").alias("t")).collect()
    assert [(r["user_id"], str(r["amount"]), r["t"]) for r in bills] == [(5, "125.5000", brute.ZERO_MICROS)]


def test_a_written_account_has_one_file_and_leaves_the_others_alone(spark, scratch_dir):
    """On a disk nothing but the document is written, and writing an account again replaces it."""

    def write(docs):
        return write_snapshots(spark.createDataFrame(docs, "user_id bigint, doc string"), scratch_dir, "reservations.json")

    def files(account):
        return [f for f in os.listdir(os.path.join(path, f"user_id={account}")) if not f.endswith(".replaced")]

    path = write([(n, f"[{n}]") for n in range(-1, 40)])
    assert all(len(files(n)) == 1 for n in range(-1, 40))
    kept = files(2)
    write([(1, "[]"), (50, "ø")])
    docs = {r["user_id"]: r["doc"] for r in scan_snapshots(spark, scratch_dir, "reservations.json").collect()}
    assert docs == {n: f"[{n}]" for n in range(-1, 40)} | {1: "[]", 50: "ø"}
    assert files(2) == kept and len(files(1)) == 1
