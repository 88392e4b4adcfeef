"""What landed pages said at any time: profile versions, and when feeds were complete."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestats.operators import pages as P
from ridestats.operators.feeds import PROFILE_COLUMNS

_FIELDS = dict(zip(PROFILE_COLUMNS, ("userReference", "firstName", "lastName", "email"), strict=True))

#: Pages of a feed whose timeline is worked out in one task.
STRETCH = 10_000

#: What a page, or a stretch of pages, means for the walk along its feed.
PASSED, ENDED, BLOCKED = 0, 1, 2


def judged_landings(pages: DataFrame) -> DataFrame:
    """Every landing of every page, decoded and judged on its own."""
    return P.decode_pages(P.latest_pages(pages, each_landing=True))


def profile_history(users: DataFrame, pages: DataFrame) -> DataFrame:
    """Every version of each account's profile, with the time it was valid.

    The row in ``users`` is the first version, valid from the beginning. Each
    good landing that differs from the version before starts a new one. Failed
    and contradictory landings change nothing.
    """
    landed = judged_landings(pages.filter((F.col("feed") == "user") & (F.col("page_cursor") == 0))).filter("good")
    texts = [F.coalesce(F.col("user_doc").getField(field), F.lit("")).alias(name) for name, field in _FIELDS.items()]
    known = users.select(
        "user_id", F.lit(None).cast("timestamp").alias("valid_from"), *[F.coalesce(c, F.lit("")).alias(c) for c in PROFILE_COLUMNS]
    )
    profiles = known.unionByName(landed.select("user_id", F.col("fetched_at").alias("valid_from"), *texts))
    in_order = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("valid_from"))
    profile = F.struct(*PROFILE_COLUMNS)
    changed = profiles.withColumn("is_new", ~profile.eqNullSafe(F.lag(profile).over(in_order))).filter("is_new")
    return changed.select(
        "user_id",
        F.row_number().over(in_order).alias("version"),
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        *PROFILE_COLUMNS,
    )


def reservation_profiles(reservations: DataFrame, history: DataFrame) -> DataFrame:
    """Each reservation with the version of its account's profile that was valid when it started.

    Accounts have few versions, so all of them are joined and the valid one
    kept. A missing start counts as the start of 1970.
    """
    # Starts are whole seconds, so a change within a second shows from the next one.
    begins, ends = (F.ceil(F.unix_micros(c) / 1_000_000) for c in ("valid_from", "valid_to"))
    versions = history.select(
        F.col("user_id").alias("account"), begins.alias("begins"), ends.alias("ends"), "version", "user_reference"
    )
    start = F.coalesce("start_s", F.lit(0))
    valid = F.coalesce(F.col("begins") <= start, F.lit(True)) & F.coalesce(F.col("ends") > start, F.lit(True))
    joined = reservations.join(versions, (F.col("user_id") == F.col("account")) & valid, "left")
    return joined.select(*reservations.columns, "version", "user_reference")


def first_stops(changes: Iterable[tuple[int, int, int]], places: int | None = None) -> list[tuple[int, int]]:
    """Each time at which the first place that isn't PASSED changes its state, with the new state.

    ``changes`` are (time, place, state). Places without a change yet are
    BLOCKED. All are PASSED together if the first ``places`` are; without
    that number there is always another place.
    """
    state: dict[int, int] = {}
    stops: list[int] = []
    unseen, before, out = 0, BLOCKED, []
    ordered = sorted(changes)
    for i, (at, place, new) in enumerate(ordered):
        state[place] = new
        if new != PASSED:
            heapq.heappush(stops, place)
        if i + 1 < len(ordered) and ordered[i + 1][0] == at:
            continue
        while stops and state[stops[0]] == PASSED:
            heapq.heappop(stops)
        while unseen in state:
            unseen += 1
        first = min(stops[0], unseen) if stops else unseen
        now = PASSED if first == places else state.get(first, BLOCKED)
        if now != before:
            out.append((at, now))
            before = now
    return out


def feed_status_history(pages: DataFrame) -> DataFrame:
    """Every moment at which a landed feed became complete, or stopped being complete.

    Only changes are followed, in the order of landing. Long feeds are worked
    out in stretches of pages first, each of which mostly changes just once,
    when all of it has landed.
    """
    ended = F.col("empty") | (F.col("feed") == "user")
    state = F.when(~F.col("good"), BLOCKED).when(ended, ENDED).otherwise(PASSED)
    landings = judged_landings(pages).filter("idx is not null").select(
        "user_id",
        "feed",
        F.floor(F.col("idx") / STRETCH).alias("stretch"),
        (F.col("idx") % STRETCH).cast("int").alias("place"),
        F.unix_micros("fetched_at").alias("at"),
        state.alias("state"),
    )
    stretches = _stops(landings, ["user_id", "feed", "stretch"], "place", STRETCH)
    changes = _stops(stretches, ["user_id", "feed"], "stretch", None)
    # The first stop may also move between missing and bad pages, which changes nothing.
    in_order = Window.partitionBy("user_id", "feed").orderBy("at")
    complete = F.col("state") == ENDED
    before = F.lag(complete, default=False).over(in_order)
    changed = changes.select("*", complete.alias("complete"), before.alias("before")).filter("complete != before")
    return changed.select("user_id", "feed", F.timestamp_micros("at").alias("changed_at"), "complete")


def _stops(changes: DataFrame, group: list[str], place: str, places: int | None) -> DataFrame:
    """``first_stops`` of each group of ``changes`` (at, ``place``, state): a row for each result."""

    @F.pandas_udf("array<struct<at:bigint,state:int>>")
    def stops(at: pd.Series, place: pd.Series, state: pd.Series) -> pd.Series:
        found = [first_stops(zip(*map(list, row)), places) for row in zip(at, place, state)]
        return pd.Series([[{"at": a, "state": s} for a, s in rows] for rows in found], dtype=object)

    gathered = changes.groupBy(*group).agg(F.collect_list(F.struct("at", F.col(place).alias("place"), "state")).alias("c"))
    found = gathered.select(*group, F.explode(stops("c.at", "c.place", "c.state")).alias("stop"))
    return found.select(*group, "stop.at", "stop.state")
