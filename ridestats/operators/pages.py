"""Landed API responses: attempts, validation and feed completeness.

``api_pages`` holds one row per landed HTTP response. A *page* is the
(user_id, feed, page_cursor) at its latest ``fetched_at``; identical rows
there count once and differing rows make the page a conflict. Each feed has
a cursor sequence (user 0; reservations 1, 2, ...; invoices 0, 10, ...;
vouchers 0, 1, ...). A feed is complete when, from the sequence start, every
page exists and is good up to an empty page; only complete feeds load.

Plan notes:

* the latest attempt of every page comes from one aggregation whose max/min
  of (instant, status, body) both picks the row and detects ties, so copies
  of a row collapse map-side and no window has to hold a page's rows;
* feed completeness is a per-feed aggregation over small per-page rows
  (no bodies), plus an anti-join for the first missing cursor;
* item rows join back to complete feeds on (user_id, feed); with adaptive
  execution, that join broadcasts the feed table when it is measured small
  and otherwise splits the hot feed's partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestats import schemas as S
from ridestats.functions import json_docs as J

FEEDS = ("user", "reservations", "invoices", "vouchers")

_FAR = 2**31 - 1

_PAGE_KEYS = ["user_id", "feed", "page_cursor"]


def sequence_index(feed: Column, cursor: Column) -> Column:
    """Position of a cursor in its feed's sequence; null when off the sequence."""
    return (
        F.when((feed == "user") & (cursor == 0), F.lit(0))
        .when((feed == "reservations") & (cursor >= 1), cursor - 1)
        .when(
            (feed == "invoices") & (cursor >= 0) & (cursor % 10 == 0),
            F.call_function("div", cursor, F.lit(10)).cast("int"),
        )
        .when((feed == "vouchers") & (cursor >= 0), cursor)
    )


def cursor_at(feed: Column, index: Column) -> Column:
    """The cursor at a position of the feed's sequence."""
    start = F.when(feed == "reservations", 1).otherwise(0)
    step = F.when(feed == "invoices", 10).when(feed == "user", 0).otherwise(1)
    return start.cast("bigint") + step * index


def latest_pages(pages: DataFrame, each_landing: bool = False) -> DataFrame:
    """One row per landed page: its latest attempt and landing statistics.

    ``conflict`` is true when different rows share the latest instant. With
    ``each_landing`` there is a row for every instant at which a page landed.
    """
    landing = ["fetched_at"] if each_landing else []
    t = F.unix_micros(F.col("fetched_at"))
    # The body travels once; ties are told apart by its hash, which therefore
    # stands before the body.
    digest = F.sha2(F.col("body").cast("binary"), 256).alias("digest")
    agg = pages.groupBy(*_PAGE_KEYS, *landing).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct(t.alias("t"), F.col("status"), digest, F.col("body"))).alias("hi"),
        F.min(F.struct((-t).alias("t"), F.col("status"), digest)).alias("lo"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count_if(F.col("status") != 200).alias("failed_rows"),
    )
    same = F.col("hi.status").eqNullSafe(F.col("lo.status")) & F.col("hi.digest").eqNullSafe(
        F.col("lo.digest")
    )
    return agg.select(
        "user_id",
        "feed",
        "page_cursor",
        F.col("hi.status").alias("status"),
        F.col("hi.body").alias("body"),
        F.timestamp_micros(F.col("hi.t")).alias("fetched_at"),
        "attempts",
        (~same).alias("conflict"),
        "first_fetched_at",
        "failed_rows",
        F.col("hi.digest").alias("digest"),
    )


# ---------------------------------------------------------------- decoding


def _path(c: Column, dotted: str) -> Column:
    for name in dotted.split("."):
        c = c.getField(name)
    return c


def _size(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def _all(arr: Column, pred) -> Column:
    return F.coalesce(F.forall(arr, pred), F.lit(True))


# Document schema and the field names that may arrive in another case, per feed.
DOCUMENTS = {
    "user": (S.USER_DOC, S.USER_KEYS),
    "reservations": (S.RESERVATIONS_DOC, S.RESERVATION_KEYS),
    "invoices": (S.INVOICES_DOC, S.INVOICE_KEYS),
    "vouchers": (S.VOUCHERS_DOC, S.VOUCHER_KEYS),
}

CHECK_COLUMNS = (
    "user_id",
    "feed",
    "page_cursor",
    "status",
    "fetched_at",
    "attempts",
    "conflict",
    "first_fetched_at",
    "failed_rows",
)


ITEM_COLUMNS = ("user_doc", "reservation_items", "invoice_items", "voucher_edges")

DECODED_COLUMNS = ("decodes", "api_error", "n_items", *ITEM_COLUMNS)


def decode_bodies(pages: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep``, and what each ``body`` decodes to as a response of its ``feed``.

    Adds ``decodes``, ``api_error``, ``n_items`` and the typed items of the
    feed (``user_doc``, ``reservation_items``, ``invoice_items`` or
    ``voucher_edges``; the others are null). Each body is parsed by exactly
    one guarded ``from_json`` in a single projection, so one scan serves all
    four feeds.
    """
    feed = F.col("feed")
    parsed = pages.select(
        "*",
        *[
            F.when(feed == name, J.decode(F.col("body"), schema, keys)).alias(f"_p_{name}")
            for name, (schema, keys) in DOCUMENTS.items()
        ],
    )
    pu, pr, pi, pv = (F.col(f"_p_{name}") for name in DOCUMENTS)
    invoices = _path(pi, "d.data.viewer.invoices")
    edges = _path(pv, "d.data.viewer.creditVouchers.edges")
    invoices_ok = _all(invoices, lambda x: J.instant_ok(x["date"]) & J.number_ok(_path(x, "total.amount"), 2, 18))
    edges_ok = _all(edges, lambda e: J.instant_ok(_path(e, "node.grantedAt")) & J.number_ok(_path(e, "node.value"), 4, 20))
    decodes = (
        F.when(feed == "user", J.decoded_ok(pu))
        .when(feed == "reservations", J.decoded_ok(pr))
        .when(feed == "invoices", J.decoded_ok(pi) & invoices_ok)
        .when(feed == "vouchers", J.decoded_ok(pv) & edges_ok)
    )
    api_error = (
        F.when(feed == "invoices", J.errors_present(_path(pi, "d.errors")))
        .when(feed == "vouchers", J.errors_present(_path(pv, "d.errors")))
        .otherwise(F.lit(False))
    )
    n_items = (
        F.when(feed == "user", F.when(J.decoded_ok(pu), F.lit(1)))
        .when(feed == "reservations", _size(_path(pr, "d")))
        .when(feed == "invoices", _size(invoices))
        .when(feed == "vouchers", _size(edges))
    )
    return parsed.select(
        *keep,
        F.coalesce(decodes, F.lit(False)).alias("decodes"),
        F.coalesce(api_error, F.lit(False)).alias("api_error"),
        n_items.cast("int").alias("n_items"),
        _path(pu, "d").alias("user_doc"),
        _path(pr, "d").alias("reservation_items"),
        invoices.alias("invoice_items"),
        edges.alias("voucher_edges"),
    )


def judge_pages(decoded: DataFrame, keep_body: bool = False) -> DataFrame:
    """Landed pages with their decoded bodies, judged by their place in the feed.

    Adds the sequence position ``idx``, and whether a page is ``good`` and
    ``empty``.
    """
    idx = sequence_index(F.col("feed"), F.col("page_cursor"))
    checked = decoded.select(*CHECK_COLUMNS, *(["body"] if keep_body else []), idx.alias("idx"), *DECODED_COLUMNS)
    good = (
        F.col("idx").isNotNull()
        & ~F.col("conflict")
        & (F.col("status") == 200)
        & F.col("decodes")
        & ~F.col("api_error")
    )
    return checked.withColumn("good", good).withColumn(
        "empty", F.col("good") & (F.col("feed") != "user") & (F.col("n_items") == 0)
    )


def decode_pages(latest: DataFrame, keep_body: bool = False) -> DataFrame:
    """The latest attempt of every page, decoded and judged."""
    kept = [*CHECK_COLUMNS, *(["body"] if keep_body else [])]
    return judge_pages(decode_bodies(latest, *kept), keep_body)


def check_pages(pages: DataFrame, keep_body: bool = False, items: bool = True) -> DataFrame:
    """Latest attempt of every page, decoded: the input of every feed operator.

    With ``items=False`` the typed items are dropped, which is all that
    validation and completeness need.
    """
    checked = decode_pages(latest_pages(pages), keep_body)
    return checked if items else checked.drop(*ITEM_COLUMNS)


def feed_summary(checks: DataFrame) -> DataFrame:
    """Per (user_id, feed): completeness, the resume cursor and the first empty page.

    Walking a feed's sequence from its start, the walk ends at the first
    empty page (complete) or at the first position that is missing or bad.
    The first bad and first empty positions come from one aggregation; the
    first missing one from an anti-join of "next position" candidates
    against the present positions, keyed by page, so no feed is ever
    gathered in one task.
    """
    per_feed = checks.groupBy("user_id", "feed").agg(
        F.min(F.when(F.col("empty"), F.col("idx"))).alias("first_empty"),
        F.min(F.when(F.col("idx").isNotNull() & ~F.col("good"), F.col("idx"))).alias("first_bad"),
    )
    present = checks.filter(F.col("idx").isNotNull()).select("user_id", "feed", "idx")
    candidates = present.select("user_id", "feed", (F.col("idx").cast("bigint") + 1).alias("idx")).unionByName(
        per_feed.select("user_id", "feed", F.lit(0).alias("idx"))
    )
    missing = (
        candidates.join(present, ["user_id", "feed", "idx"], "left_anti")
        .groupBy("user_id", "feed")
        .agg(F.min("idx").alias("first_missing"))
    )
    s = per_feed.join(missing, ["user_id", "feed"], "left")
    bad = F.coalesce(F.col("first_bad"), F.lit(_FAR))
    gap = F.coalesce(F.col("first_missing"), F.lit(_FAR))
    complete = F.when(F.col("feed") == "user", (bad > 0) & (gap > 0)).otherwise(
        F.col("first_empty").isNotNull() & (F.col("first_empty") < bad) & (F.col("first_empty") < gap)
    )
    complete = F.coalesce(complete, F.lit(False))
    next_idx = F.when(~complete, F.least(bad, gap))
    return s.select(
        "user_id",
        "feed",
        complete.alias("complete"),
        cursor_at(F.col("feed"), next_idx).cast("int").alias("next_cursor"),
        "first_empty",
    )


def feed_status(checks: DataFrame) -> DataFrame:
    """Whether each landed feed is complete: the all-or-nothing load rule."""
    return feed_summary(checks).select("user_id", "feed", "complete")


def feed_resume_points(checks: DataFrame) -> DataFrame:
    """The first cursor a stopped fetch must request again (null when complete)."""
    return feed_summary(checks).select("user_id", "feed", "complete", "next_cursor")


def _with_first_empty(checks: DataFrame) -> DataFrame:
    firsts = checks.groupBy("user_id", "feed").agg(
        F.min(F.when(F.col("empty"), F.col("idx"))).alias("first_empty")
    )
    return checks.join(firsts, ["user_id", "feed"])


def _outcome() -> Column:
    """What the loader makes of a page that knows its feed's first empty page."""
    return (
        F.when(
            F.col("idx").isNull()
            | (F.col("first_empty").isNotNull() & (F.col("idx") > F.col("first_empty"))),
            "ignored",
        )
        .when(F.col("conflict"), "conflict")
        .when(F.col("status") != 200, "http_error")
        .when(~F.col("decodes"), "undecodable")
        .when(F.col("api_error"), "api_error")
        .when(F.col("n_items") == 0, "empty")
        .otherwise("items")
    )


def classify_pages(checks: DataFrame) -> DataFrame:
    """What the loader makes of every landed page, first matching rule wins."""
    outcome = _outcome()
    return _with_first_empty(checks).select(
        "user_id",
        "feed",
        "page_cursor",
        outcome.alias("outcome"),
        F.when(outcome.isin("items", "empty"), F.col("n_items")).cast("int").alias("items"),
        "fetched_at",
    )


def feed_refetch_plan(checks: DataFrame) -> DataFrame:
    """The pages of each incomplete feed to request again, as runs of cursors.

    A run holds neighbouring pages with the same reason: 'missing', or the
    outcome that makes a landed page bad. Where no empty page has landed, the
    last run has no end (``last_cursor`` null): request pages until an empty
    one comes. Complete feeds have no runs.

    Each page tells its neighbours its state, in one aggregation keyed by
    page. That shows where runs begin and end, so gaps are never filled with
    rows, and only the edges of runs are brought in order for each feed.
    """
    feed, idx = F.col("feed"), F.col("idx").cast("bigint")
    outcome = _outcome()
    pages = (
        _with_first_empty(checks)
        .filter(outcome != "ignored")
        .select("user_id", "feed", idx.alias("idx"), F.when(F.col("good"), "good").otherwise(outcome).alias("state"), "empty")
    )
    state, nothing = F.col("state"), F.lit(None).cast("string")

    def told(rows: DataFrame, to: Column, own=nothing, before=nothing, after=nothing) -> DataFrame:
        return rows.select(
            "user_id", "feed", to.alias("idx"), own.alias("own"), before.alias("before"), after.alias("after")
        )

    positions = (
        told(pages, F.col("idx"), own=state)
        .unionByName(told(pages.filter(~F.col("empty") & (feed != "user")), F.col("idx") + 1, before=state))
        .unionByName(told(pages.filter(F.col("idx") > 0), F.col("idx") - 1, after=state))
        .unionByName(told(checks.select("user_id", "feed").distinct(), F.lit(0).cast("bigint")))
        .groupBy("user_id", "feed", "idx")
        .agg(*[F.max(c).alias(c) for c in ("own", "before", "after")])
    )
    reason, before, after = (F.coalesce(F.col(c), F.lit("missing")) for c in ("own", "before", "after"))
    edges = positions.select(
        "user_id",
        "feed",
        "idx",
        reason.alias("reason"),
        ((F.col("idx") == 0) | (before != reason)).alias("first"),
        (after != reason).alias("last"),
    ).filter((F.col("reason") != "good") & (F.col("first") | F.col("last")))
    in_order = Window.partitionBy("user_id", "feed").orderBy("idx")
    end = F.when(F.col("last") | (feed == "user"), F.col("idx")).otherwise(F.lead("idx").over(in_order))
    return (
        edges.withColumn("end", end)
        .filter("first")
        .select(
            "user_id",
            "feed",
            cursor_at(feed, F.col("idx")).alias("first_cursor"),
            cursor_at(feed, F.col("end")).alias("last_cursor"),
            "reason",
        )
    )


def _latest_rows(pages: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """All distinct rows at the latest instant of the ``kept`` pages (default: all), with attempts.

    Pages without ties take their chosen row; a conflict page brings back
    every distinct row tied at its latest instant.
    """
    latest = latest_pages(pages)
    if kept is not None:
        latest = latest.join(kept.select(*_PAGE_KEYS), _PAGE_KEYS, "left_semi")
    plain = latest.filter(~F.col("conflict")).select(*_PAGE_KEYS, "status", "body", "fetched_at", "attempts")
    tied = latest.filter(F.col("conflict")).select(*_PAGE_KEYS, F.col("fetched_at").alias("_latest"), "attempts")
    tied_rows = (
        pages.join(tied, _PAGE_KEYS)
        .filter(F.col("fetched_at") == F.col("_latest"))
        .select(*_PAGE_KEYS, "status", "body", "fetched_at", "attempts")
        .distinct()
    )
    return plain.unionByName(tied_rows)


def latest_page_attempts(pages: DataFrame) -> DataFrame:
    """The attempt that counts for each page, with the number of attempts."""
    return _latest_rows(pages).select(
        *_PAGE_KEYS, "status", "body", "fetched_at", F.col("attempts").cast("bigint")
    )


def cut_at_first_empty_page(pages: DataFrame, checks: DataFrame) -> DataFrame:
    """Latest rows of the sequence pages before each feed's first empty page.

    Completeness is not checked: bad pages before the first empty page stay.
    """
    kept = _with_first_empty(checks).filter(
        F.col("idx").isNotNull()
        & (F.col("first_empty").isNull() | (F.col("idx") < F.col("first_empty")))
    )
    return _latest_rows(pages, kept).select(*_PAGE_KEYS, "status", "body", "fetched_at")


def quarantine_failed_feeds(pages: DataFrame, summary: DataFrame) -> DataFrame:
    """Every landed row (repeats kept) of feeds that are not complete."""
    complete = summary.filter(F.col("complete")).select("user_id", "feed")
    return pages.join(complete, ["user_id", "feed"], "left_anti").select(*pages.columns)


def feed_landing_summary(checks: DataFrame, summary: DataFrame) -> DataFrame:
    """Landing health of each feed: rows, pages, retries, failures, time span."""
    per_feed = checks.groupBy("user_id", "feed").agg(
        F.sum("attempts").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.count_if(F.col("first_fetched_at") != F.col("fetched_at")).cast("bigint").alias("retried_pages"),
        F.sum("failed_rows").cast("bigint").alias("failed_rows"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_feed.join(summary.select("user_id", "feed", "complete"), ["user_id", "feed"]).select(
        "user_id",
        "feed",
        "rows",
        "pages",
        "retried_pages",
        "failed_rows",
        "first_fetched_at",
        "last_fetched_at",
        "complete",
    )
