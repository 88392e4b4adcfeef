"""Jobs that refresh tables and caches, or report on feeds, against row-by-row models."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import shutil
from decimal import Decimal

import brute
import pytest
import support
from pyspark.sql import functions as F

from ridestats import schemas as S
from ridestats.operators import pages as P
from ridestats.operators import reports, upserts
from ridestats.plans import cache, feeds, nightly, typed
from ridestats.schemas import REPORT_COLUMNS
from ridestats.sources.buckets import BucketedTables
from ridestats.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]
T0 = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def _same(df, expected):
    got = support.spark_rows(df)
    exp = collections.Counter(tuple(support._norm(x) for x in r) for r in expected)
    assert got == exp, support.diff(got, exp)


def _landed(spark, folder):
    pages = read_table(spark, folder, "api_pages").withColumn("fetched_at", F.unix_micros("fetched_at"))
    rows = [tuple(r) for r in pages.collect()]
    model = brute.pages_model(rows)
    return rows, model, brute.feeds_model(model)


def _table(spark, folder, name):
    return list(support.spark_rows(read_table(spark, folder, name)).elements())


def _refetch_model(model, status):
    """Runs of pages to request again, page by page."""
    runs = []
    for (user, feed), (_, _, first_empty) in status.items():
        state = {}
        for (u, f, _), page in model.items():
            if (u, f) == (user, feed) and page["idx"] is not None:
                reason = (
                    "good" if page["good"] else "conflict" if page["conflict"] else "http_error" if page["status"] != 200
                    else "api_error" if page["decodes"] else "undecodable"
                )
                state[page["idx"]] = reason
        stop = 1 if feed == "user" else first_empty if first_empty is not None else max(state, default=-1) + 1
        open_end = feed != "user" and first_empty is None
        current = None
        for i in range(stop):
            reason = state.get(i, "missing")
            if reason == "good":
                current = None
            elif current and current[4] == reason:
                current[3] = brute.cursor_at(feed, i)
            else:
                current = [user, feed, brute.cursor_at(feed, i), brute.cursor_at(feed, i), reason]
                runs.append(current)
        if open_end:
            runs.append([user, feed, brute.cursor_at(feed, stop), None, "missing"])
    return runs


@pytest.mark.parametrize("name", FOLDERS)
def test_refetch_plan_matches_model(spark, data_root, name):
    folder = os.path.join(data_root, name)
    _, model, status = _landed(spark, folder)
    plan = feeds.feed_refetch_plan(spark, folder)
    _same(plan, _refetch_model(model, status))
    lowest = {tuple(r) for r in plan.groupBy("user_id", "feed").agg(F.min("first_cursor")).collect()}
    assert lowest == {(u, f, nxt) for (u, f), (complete, nxt, _) in status.items() if not complete}


def test_refetch_plan_cases(spark):
    # Pages made up for the test: far-off cursors, neighbours with the same and other faults.
    trip = '[{"licencePlate":"A"}]'
    rows = [
        (1, "reservations", 1, 500, None), (1, "reservations", 2, 502, None), (1, "reservations", 3, 200, "{"),
        (1, "reservations", 4, 200, trip), (1, "reservations", 9, 200, "[]"), (1, "reservations", 12, 500, None),
        (2, "vouchers", 2**31 - 1, 500, None), (3, "user", 5, 200, "{}"), (4, "user", 0, 200, "{}"),
        (5, "reservations", 0, 200, trip),
    ]
    pages = spark.createDataFrame([(*r, T0) for r in rows], S.API_PAGES)
    _same(P.feed_refetch_plan(P.check_pages(pages)), [
        (1, "reservations", 1, 2, "http_error"), (1, "reservations", 3, 3, "undecodable"), (1, "reservations", 5, 8, "missing"),
        (2, "vouchers", 0, 2**31 - 2, "missing"), (2, "vouchers", 2**31 - 1, 2**31 - 1, "http_error"),
        (2, "vouchers", 2**31, None, "missing"), (3, "user", 0, 0, "missing"), (5, "reservations", 1, None, "missing"),
    ])


@pytest.mark.parametrize("name", FOLDERS)
def test_refreshed_tables_match_model(spark, data_root, name, scratch_dir):
    folder = os.path.join(data_root, name)
    rows, _, status = _landed(spark, folder)
    report = support.spark_rows(nightly.usage_report_after_refresh(spark, folder, scratch_dir))
    for table, feed in (("users", "user"), ("reservations", "reservations"), ("invoices", "invoices"), ("vouchers", "vouchers")):
        fresh = {u for (u, f), (complete, *_) in status.items() if f == feed and complete}
        kept = [r for r in _table(spark, folder, table) if r[0] not in fresh]
        expected = kept + brute.loaded_items(rows, feed)
        _same(getattr(nightly, f"upsert_{'user_profiles' if feed == 'user' else feed + '_from_feeds'}")(spark, folder), expected)
        _same(read_table(spark, scratch_dir, table), expected)
    assert report == support.spark_rows(typed.usage_report(spark, scratch_dir))
    incomplete = {k for k, v in status.items() if not v[0]}
    _same(spark.read.parquet(os.path.join(scratch_dir, "quarantine")), [r for r in rows if r[:2] in incomplete])


def _versions(spark, root):
    versions = spark.read.parquet(os.path.join(root, "versions")).select("version", "published_at").distinct()
    return [r["version"] for r in versions.orderBy("published_at").collect()]


def test_history_builds_night_on_night(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    history = nightly.usage_report_history(spark, folder, scratch_dir).orderBy("night").collect()
    landed, at = _landed(spark, folder)[0], read_table(spark, folder, "api_pages").columns.index("fetched_at")
    nights = sorted(os.listdir(os.path.join(scratch_dir, "changes")))
    published = _versions(spark, scratch_dir)
    versions = dict(zip(nights, [BucketedTables.open(spark, scratch_dir, p) for p in published[1:]], strict=True))
    tables = {t: _table(spark, folder, t) for t in ("users", "reservations", "invoices", "vouchers")}
    for night in nights:
        end = dt.datetime.fromisoformat(night + "T00:00:00+00:00") + dt.timedelta(days=1)
        rows = [r for r in landed if r[at] < end.timestamp() * 1_000_000]
        status = brute.feeds_model(brute.pages_model(rows))
        for table, kept in tables.items():
            feed = "user" if table == "users" else table
            fresh = {u for (u, f), (complete, *_) in status.items() if f == feed and complete}
            tables[table] = [r for r in kept if r[0] not in fresh] + brute.loaded_items(rows, feed)
            _same(versions[night].read(table), tables[table])
    known = {r["user_id"]: tuple(r) for r in typed.usage_report(spark, folder).collect()}
    for night in nights:
        changed = {r["user_id"]: tuple(r)[1:] for r in history if str(r["night"]) == night}
        assert all(known.get(u) != r for u, r in changed.items())
        known |= changed
        whole = reports.usage_report_from_invoices(*[versions[night].read(t) for t in tables])
        assert known == {r["user_id"]: tuple(r) for r in whole.collect()}
        _same(versions[night].read("usage_report"), list(known.values()))
    assert history and len({(r["night"], r["user_id"]) for r in history}) == len(history)


@pytest.mark.parametrize("name", FOLDERS)
def test_profile_changes_match_model(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows, _, _ = _landed(spark, folder)
    columns = ("user_reference", "first_name", "last_name", "email")
    known = collections.defaultdict(list)
    for r in _table(spark, folder, "users"):
        known[r[0]].append(r[1:])
    expected = []
    for user, *landed in brute.loaded_items(rows, "user"):
        for old in known[user] or [None]:
            changed = [c for c, a, b in zip(columns, landed, old or [""] * 4) if a != (b or "")]
            expected.append((user, "new" if old is None else "changed" if changed else "same", changed))
    _same(feeds.profile_changes(spark, folder), expected)


def test_report_changes_match_both_reports(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.01")
    got = {r[0]: (r[1], r[2]) for r in nightly.usage_report_changes(spark, folder, scratch_dir).collect()}
    before = {r[0]: r[1:] for r in typed.usage_report(spark, folder).collect()}
    after = {r[0]: r[1:] for r in typed.usage_report(spark, scratch_dir).collect()}
    expected = {}
    for user, metrics in after.items():
        old = before.get(user) or [[] if kind.startswith("array") else 0 for _, kind in REPORT_COLUMNS]
        changed = [name for (name, _), a, b in zip(REPORT_COLUMNS, metrics, old) if a != b]
        expected[user] = ("new" if user not in before else "changed" if changed else "same", changed)
    assert got == expected
    assert {status for status, _ in got.values()} >= {"changed", "same"}


def test_new_accounts_report_their_metrics_as_changes(spark):
    columns = "user_id bigint, " + ", ".join(f"{name} {kind}" for name, kind in REPORT_COLUMNS)
    driver = (1, 2, 1, 0, 30, [(2026, 30)], 0, 0, Decimal(0), Decimal(0), Decimal(0))
    idle = (2, 0, 0, 0, 0, [], 0, 0, Decimal(0), Decimal(0), Decimal(0))
    after = spark.createDataFrame([driver, idle], columns)
    _same(reports.usage_report_changes(after.limit(0), after), [
        (1, "new", ["total_reservations", "unique_cars", "payg_minutes", "minutes_per_year"]), (2, "new", []),
    ])


@pytest.mark.parametrize("name", FOLDERS)
def test_repeated_items_match_model(spark, data_root, name):
    folder = os.path.join(data_root, name)
    _, model, status = _landed(spark, folder)
    ids = collections.defaultdict(list)
    for (user, feed, _), page in model.items():
        complete, _, first_empty = status[user, feed]
        if feed not in ("reservations", "vouchers") or not complete or page["idx"] is None or page["idx"] >= first_empty:
            continue
        doc = brute.loads(page["body"])
        if feed == "reservations":
            found = [brute.field(item or {}, "reservationId") for item in doc or []]
            ids[user, feed] += [i if type(i) is int else None for i in found]
        else:
            viewer = brute.as_obj(brute.field(brute.as_obj(brute.field(doc, "data")), "viewer"))
            edges = brute.as_list(brute.field(brute.as_obj(brute.field(viewer, "creditVouchers")), "edges"))
            found = [brute.field(brute.as_obj(brute.field(brute.as_obj(e), "node")), "id") for e in edges]
            ids[user, feed] += [i if isinstance(i, str) else None for i in found]
    expected = []
    for key, found in ids.items():
        with_id = [i for i in found if i is not None]
        if found:
            expected.append((*key, len(found), len(found) - len(with_id), len(set(with_id)), len(with_id) - len(set(with_id))))
    _same(feeds.repeated_feed_items(spark, folder), expected)


def _cached(rows):
    """Decoded documents by account and name."""
    decoded = {}
    for user, name, doc, _ in rows:
        try:
            items = brute.decode_cache(name, doc)
        except brute.Bad:
            continue
        if items:
            decoded[user, name] = items
    return decoded


def test_cached_and_landed_reservations_compare_as_multisets(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows, _, status = _landed(spark, folder)
    landed = collections.defaultdict(collections.Counter)
    for user, *item in brute.loaded_items(rows, "reservations"):
        landed[user][tuple(item)] += 1
    expected = []
    for (user, name), items in _cached(_table(spark, folder, "cache_files")).items():
        if name == "reservations.json" and status.get((user, "reservations"), (False,))[0]:
            a, b = collections.Counter(items["reservations"]), landed[user]
            expected.append((user, a.total(), b.total(), (b - a).total(), (a - b).total()))
    _same(cache.cache_vs_feed_counts(spark, folder), expected)


def test_report_from_cache_equals_report_over_its_documents(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.01")
    cached = _cached(_table(spark, folder, "cache_files"))
    accounts = {u for u, _ in cached if (u, "reservations.json") in cached and (u, "financials.json") in cached}
    report = cache.usage_report_from_cache(spark, folder).collect()
    assert {r.user_id for r in report} == accounts and len(report) == len(accounts)
    for r in report:
        trips, money = cached[r.user_id, "reservations.json"]["reservations"], cached[r.user_id, "financials.json"]
        minutes = [int((end - start) / 60) for _, start, end in trips]
        assert (r.total_reservations, r.unique_cars) == (len(trips), len({plate for plate, *_ in trips}))
        assert r.trip_minutes == sum(m for m in minutes if m > 120) and r.payg_minutes == sum(m for m in minutes if m <= 120)
        assert (r.total_invoices, r.total_vouchers) == (len(money["bills"]), len(money["vouchers"]))
        assert r.free_minutes == sum(v for _, v in money["vouchers"] if v <= 40)


def test_refreshed_cache_serves_the_next_run(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.01")
    old = {r[:2]: r[2] for r in _table(spark, folder, "cache_files")}
    status = {r[0]: r[1:] for r in cache.account_load_status(spark, folder).collect()}
    result = cache.upsert_cache_files(spark, folder, scratch_dir).collect()
    fresh = {(r.user_id, r.file_name): json.loads(r.doc) for r in result if r.written}
    assert set(fresh) == {
        (u, name) for u, sources in status.items() for name, s in zip(("reservations.json", "financials.json"), sources) if s == "feed"
    }
    assert {(r.user_id, r.file_name): r.doc for r in result if not r.written} == {k: v for k, v in old.items() if k not in fresh}
    for refresh in (cache.refresh_reservation_cache, cache.refresh_financial_cache):
        for r in refresh(spark, folder).collect():
            assert json.loads(r.doc) == fresh.pop((r.user_id, r.file_name))
    assert not fresh
    failed = {r[0] for r in spark.read.parquet(os.path.join(scratch_dir, "failed")).collect()}
    assert failed == {u for u, sources in status.items() if "failed" in sources}

    shutil.copy(os.path.join(folder, "api_pages.parquet"), scratch_dir)
    again = {r[0]: r[1:] for r in cache.account_load_status(spark, scratch_dir).collect()}
    assert again == {u: tuple("cache" if s == "feed" else s for s in sources) for u, sources in status.items()}
    assert support.spark_rows(cache.usage_report_cache_first(spark, scratch_dir)) == support.spark_rows(
        cache.usage_report_cache_first(spark, folder)
    )
    assert not any(r.written for r in cache.upsert_cache_files(spark, scratch_dir).collect())


def test_a_night_that_stops_leaves_the_published_tables(spark, data_root, scratch_dir, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    nightly.create_published_tables(spark, scratch_dir, folder)
    monday = support.spark_rows(nightly.refresh_published_tables(spark, scratch_dir, folder))
    assert monday == support.spark_rows(nightly.usage_report_after_refresh(spark, folder))
    published = _versions(spark, scratch_dir)

    def stop(*_args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setitem(upserts.REFRESHES, "vouchers", ("vouchers", stop))
        with pytest.raises(RuntimeError, match="stopped"):
            nightly.refresh_published_tables(spark, scratch_dir, folder)
    assert _versions(spark, scratch_dir) == published
    assert support.spark_rows(BucketedTables.open(spark, scratch_dir).read("usage_report")) == monday
    assert support.spark_rows(nightly.refresh_published_tables(spark, scratch_dir, folder)) == monday
    assert len(_versions(spark, scratch_dir)) == len(published) + 1
