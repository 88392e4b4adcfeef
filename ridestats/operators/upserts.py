"""Refreshing the typed tables from landed feeds.

An account whose landed feed is complete has all its rows replaced by the
feed's rows (possibly none); every other row stays exactly as it is. The
replace is an anti-join on the refreshed accounts plus a union. ``upsert``
gives a whole new table; tables in buckets take ``refreshed_rows`` and rewrite
only the buckets of those accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestats.operators import feeds as FD
from ridestats.operators import pages as P
from ridestats.operators import reports as R


def complete_accounts(summary: DataFrame, feed: str) -> DataFrame:
    """Accounts whose landed ``feed`` is complete."""
    return summary.filter((F.col("feed") == feed) & F.col("complete")).select("user_id")


#: For each typed table, the feed that refreshes it and the loader of its rows.
#: Landed invoices stay in minor units, rounded half up to 2 places.
REFRESHES = {
    "users": ("user", FD.load_user_profiles),
    "reservations": ("reservations", FD.load_reservation_feeds),
    "invoices": ("invoices", FD.load_invoice_feeds_minor),
    "vouchers": ("vouchers", FD.load_voucher_feeds),
}


def refreshed_rows(name: str, checks: DataFrame, summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accounts that landed feeds refresh in a typed table, and their new rows."""
    feed, load = REFRESHES[name]
    return complete_accounts(summary, feed), load(checks, summary)


def upsert(name: str, table: DataFrame, checks: DataFrame, summary: DataFrame) -> DataFrame:
    """A whole typed table with the accounts of complete feeds replaced, or added."""
    accounts, rows = refreshed_rows(name, checks, summary)
    return table.join(accounts, "user_id", "left_anti").unionByName(rows.select(*table.columns))


def fully_loaded_accounts(summary: DataFrame) -> DataFrame:
    """Accounts whose user, reservations, invoices and vouchers feeds are all complete."""
    return (
        summary.filter(F.col("complete"))
        .groupBy("user_id")
        .agg(F.count_distinct("feed").alias("n"))
        .filter(F.col("n") == len(P.FEEDS))
        .select("user_id")
    )


def usage_report_from_pages(checks: DataFrame, summary: DataFrame) -> DataFrame:
    """The ten metrics straight from landed pages, for fully loaded accounts."""
    return R.usage_report(
        fully_loaded_accounts(summary),
        FD.load_reservation_feeds(checks, summary),
        FD.load_invoice_feeds(checks, summary),
        FD.load_voucher_feeds(checks, summary),
    )
