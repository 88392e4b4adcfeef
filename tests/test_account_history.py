"""Profile versions, feed completeness over time, and findings across trips, against row-by-row models."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os
import random

import brute
import pytest
import support
from pyspark.sql import functions as F

from ridestats import schemas as S
from ridestats.operators import history, metrics, trips
from ridestats.plans import accounts, feeds
from ridestats.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _same(df, expected):
    got, exp = support.spark_rows(df), collections.Counter(tuple(support._norm(x) for x in r) for r in expected)
    assert got == exp, support.diff(got, exp)


def _pages(spark, folder):
    pages = read_table(spark, folder, "api_pages").withColumn("fetched_at", F.unix_micros("fetched_at"))
    return pages.columns.index("fetched_at"), [tuple(r) for r in pages.collect()]


@pytest.mark.parametrize("name", FOLDERS)
def test_profiles_match_model(spark, data_root, name):
    folder = os.path.join(data_root, name)
    at, landed = _pages(spark, folder)
    landings = collections.defaultdict(list)
    for row in landed:
        if row[1] == "user" and row[2] == 0:
            landings[row[0], row[at]].append(row)
    versions = {r[0]: [(None, tuple(c or "" for c in r[1:]))] for r in read_table(spark, folder, "users").collect()}
    for (user, time), rows in sorted(landings.items()):
        for _, *profile in brute.loaded_items(rows, "user"):
            known = versions.setdefault(user, [])
            if not known or known[-1][1] != tuple(profile):
                known.append((time, tuple(profile)))
    expected = [
        (user, n + 1, begin, known[n + 1][0] if n + 1 < len(known) else None, *profile)
        for user, known in versions.items()
        for n, (begin, profile) in enumerate(known)
    ]
    _same(accounts.profile_history(spark, folder), expected)
    assert len(expected) > len(versions)

    def valid(user, start):
        micros = (start or 0) * 1_000_000
        found = [(n + 1, p[0]) for n, (begin, p) in enumerate(versions.get(user, [])) if begin is None or begin <= micros]
        return found[-1] if found else (None, None)

    reservations = [tuple(r) for r in read_table(spark, folder, "reservations").collect()]
    _same(accounts.reservation_profiles(spark, folder), [(*r, *valid(r[0], r[2])) for r in reservations])


def test_a_trip_at_the_moment_of_a_change_has_the_new_profile(spark):
    change = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    later = change + dt.timedelta(microseconds=1)
    rows = [(1, 1, None, change, "old"), (1, 2, change, later, "new"), (1, 3, later, None, "last"), (2, 1, change, None, "late")]
    columns = "user_id bigint, version int, valid_from timestamp, valid_to timestamp, user_reference string"
    second = int(change.timestamp())
    starts = [(1, "", second - 1, 0), (1, "", second, 0), (1, "", second + 1, 0), (1, "", None, 0), (2, "", second - 1, 0), (3, "", 1, 1)]
    found = history.reservation_profiles(spark.createDataFrame(starts, S.RESERVATIONS), spark.createDataFrame(rows, columns))
    _same(found, [(*s, *v) for s, v in zip(starts, [(1, "old"), (2, "new"), (3, "last"), (1, "old"), (None, None), (None, None)])])


@pytest.mark.parametrize("name,stretch", [("sf0.01", 10_000), ("sf0.01", 2), ("odd", 3)])
def test_feed_status_at_any_time_matches_model(spark, data_root, monkeypatch, name, stretch):
    monkeypatch.setattr(history, "STRETCH", stretch)
    folder = os.path.join(data_root, name)
    at, landed = _pages(spark, folder)
    by_feed = collections.defaultdict(list)
    for row in landed:
        by_feed[row[:2]].append(row)
    expected = []
    for feed, rows in by_feed.items():
        before = False
        for time in sorted({r[at] for r in rows}):
            complete = brute.feeds_model(brute.pages_model([r for r in rows if r[at] <= time]))[feed][0]
            if complete != before:
                expected.append((*feed, time, complete))
                before = complete
    found = accounts.feed_status_history(spark, folder)
    _same(found, expected)
    last = {tuple(r)[:2]: r["complete"] for r in found.orderBy("changed_at").collect()}
    assert all(last.get((r["user_id"], r["feed"]), False) == r["complete"] for r in feeds.feed_status(spark, folder).collect())


def test_first_stops_match_model():
    rng = random.Random(2)
    for size in (1, 3, 6):
        for _ in range(300):
            changes = list({(rng.randrange(12), p): (p, rng.choice([0, 0, 1, 2])) for p in range(size) for _ in range(3)}.items())
            changes = sorted({(t, p): s for (t, _), (p, s) in changes}.items())
            changes = [(t, p, s) for (t, p), s in changes]
            state, before, expected = [history.BLOCKED] * size, history.BLOCKED, []
            for time in sorted({t for t, *_ in changes}):
                for _, place, new in (c for c in changes if c[0] == time):
                    state[place] = new
                now = next((s for s in state if s != history.PASSED), history.PASSED)
                if now != before:
                    expected.append((time, now))
                    before = now
            assert history.first_stops(changes, size) == expected


def test_overlaps_match_all_pairs(spark):
    rng, start = random.Random(7), 1_700_000_000
    rows = [(rng.randint(1, 3), rng.choice(["A", "a", "B ", "", None]), start + 600 * rng.randrange(9000), None) for _ in range(500)]
    rows = [(u, p, s, s + 600 * rng.randint(-1, 40)) for u, p, s, _ in rows] + [(1, "A", None, start), (1, "A", start, 0), (1, "A", 0, start * 2)]
    rows += rows[:50] + [(4, "A", start, start + 600 * 9000)]
    usable = {r for r in rows if r[1] and r[2] and r[3] and r[3] > r[2]}
    counts = {r: sum(o[1] == r[1] and o[2] < r[3] and r[2] < o[3] for o in usable) - 1 for r in usable}
    _same(trips.overlapping_trips(spark.createDataFrame(rows, S.RESERVATIONS)), [(*r, n) for r, n in counts.items() if n])


def test_threshold_matches_every_split(spark):
    rng, rows = random.Random(9), []
    for year, lengths in ((2020, (20, 300)), (2021, (50, 55)), (2022, (7, 7))):
        start = int(dt.datetime(year, 6, 1, tzinfo=dt.timezone.utc).timestamp())
        rows += [(1, "A", start, start + 60 * max(1, int(rng.gauss(m, m / 10 if year < 2022 else 0)))) for m in lengths * 60]

    def spread(values):
        logs = [math.log(v) for v in values]
        return sum((x - sum(logs) / len(logs)) ** 2 for x in logs) if logs else 0

    by_year = collections.defaultdict(list)
    for _, _, start, end in rows:
        by_year[dt.datetime.fromtimestamp(start, dt.timezone.utc).year].append((end - start) // 60)
    found = {r["year"]: tuple(r)[1:] for r in trips.tariff_threshold_fit(spark.createDataFrame(rows, S.RESERVATIONS)).collect()}
    assert set(found) == {2020, 2021}
    for year, (threshold, short, long, explained) in found.items():
        lengths = by_year[year]
        sums = {t: spread([m for m in lengths if m <= t]) + spread([m for m in lengths if m > t]) for t in set(lengths) - {max(lengths)}}
        assert threshold == min(t for t, s in sums.items() if s <= min(sums.values()) * (1 + 1e-9))
        assert (short, long) == (sum(m <= threshold for m in lengths), sum(m > threshold for m in lengths))
        assert abs(explained - (1 - min(sums.values()) / spread(lengths))) < 1e-9


def test_car_estimates_stay_near_exact_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cars = collections.defaultdict(lambda: collections.defaultdict(set))
    for user, plate, start, _ in read_table(spark, folder, "reservations").collect():
        cars[user][dt.datetime.fromtimestamp(start or 0, dt.timezone.utc).year].add(plate or "")
    found = {tuple(r)[:3]: r[3] for r in accounts.approx_cars_by_years(spark, folder).collect()}
    assert set(found) == {(u, a, b) for u, years in cars.items() for a in years for b in years if a <= b}
    for (user, first, last), estimate in found.items():
        exact = len(set().union(*(plates for year, plates in cars[user].items() if first <= year <= last)))
        assert abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)
    assert metrics.car_summaries(read_table(spark, folder, "reservations").limit(0)).count() == 0
