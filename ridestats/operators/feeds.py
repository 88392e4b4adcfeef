"""Typed rows from the landed pages of complete feeds.

Only complete feeds load (all or nothing per account and feed). Items come
from the sequence pages before the feed's first empty page; the same item
on two pages gives two rows, a page landed twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestats import schemas as S
from ridestats.functions import json_docs as J
from ridestats.functions import values as V
from ridestats.operators import pages as P


def loadable_pages(checks: DataFrame, summary: DataFrame, feed: str) -> DataFrame:
    """Decoded pages that a complete ``feed`` loads: those before its first empty page.

    The join to the per-feed summary is on (user_id, feed); adaptive
    execution broadcasts the summary when it is measured small and splits a
    hot feed's partitions otherwise.
    """
    complete = summary.filter(F.col("complete") & (F.col("feed") == feed)).select(
        "user_id", "feed", "first_empty"
    )
    kept = checks.filter(F.col("feed") == feed).join(complete, ["user_id", "feed"])
    if feed == "user":
        return kept.filter(F.col("idx") == 0)
    return kept.filter(F.col("idx") < F.col("first_empty"))


def _summary(checks: DataFrame, summary: DataFrame | None) -> DataFrame:
    return summary if summary is not None else P.feed_summary(checks)


def _items(pages: DataFrame, items: str) -> DataFrame:
    return pages.select("user_id", "idx", F.posexplode(items).alias("pos", "item"))


def reservation_items(checks: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """user_id, idx, pos and the typed reservation of each loaded item."""
    loaded = loadable_pages(checks, _summary(checks, summary), "reservations")
    return _items(loaded, "reservation_items").select(
        "user_id",
        "idx",
        "pos",
        F.coalesce(F.col("item.licencePlate"), F.lit("")).alias("plate"),
        F.coalesce(F.col("item.openCallSuccessfulTime"), F.lit(0).cast("bigint")).alias("start_s"),
        F.coalesce(F.col("item.closeCallSuccessfulTime"), F.lit(0).cast("bigint")).alias("end_s"),
    )


def load_reservation_feeds(checks: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Typed reservations of every complete reservations feed."""
    return reservation_items(checks, summary).select("user_id", "plate", "start_s", "end_s")


def invoice_items(checks: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """user_id, idx, pos, billed_at and the amount in minor units of each invoice."""
    loaded = loadable_pages(checks, _summary(checks, summary), "invoices")
    return _items(loaded, "invoice_items").select(
        "user_id",
        "idx",
        "pos",
        J.instant_or_zero(F.col("item.date")).alias("billed_at"),
        J.exact_number(F.col("item.total.amount"), 2, 18).alias("amount_minor"),
    )


def load_invoice_feeds(checks: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Bills in whole currency: each landed amount divided by 100 exactly once."""
    return invoice_items(checks, summary).select(
        "user_id", "billed_at", V.minor_to_major(F.col("amount_minor")).alias("amount")
    )


def load_invoice_feeds_minor(checks: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Invoices as landed, in minor units (for refreshing the invoices table)."""
    return invoice_items(checks, summary).select("user_id", "billed_at", "amount_minor")


def voucher_items(checks: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    loaded = loadable_pages(checks, _summary(checks, summary), "vouchers")
    return _items(loaded, "voucher_edges").select(
        "user_id",
        "idx",
        "pos",
        J.instant_or_zero(F.col("item.node.grantedAt")).alias("granted_at"),
        J.exact_number(F.col("item.node.value"), 4, 20).alias("value"),
    )


def load_voucher_feeds(checks: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Credit vouchers of every complete vouchers feed; identical vouchers all count."""
    return voucher_items(checks, summary).select("user_id", "granted_at", "value")


def load_user_profiles(checks: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Profiles from page 0 of complete user feeds; text kept exactly, null gives ''."""
    loaded = loadable_pages(checks, _summary(checks, summary), "user")

    def text(field: str) -> Column:
        return F.coalesce(F.col("user_doc").getField(field), F.lit(""))

    return loaded.select(
        "user_id",
        text("userReference").alias("user_reference"),
        text("firstName").alias("first_name"),
        text("lastName").alias("last_name"),
        text("email").alias("email"),
    )


PROFILE_COLUMNS = ("user_reference", "first_name", "last_name", "email")


def profile_changes(users: DataFrame, checks: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """How each landed profile differs from ``users``: new, changed or same."""
    landed = load_user_profiles(checks, summary)
    old = users.select("user_id", *[F.col(c).alias(f"old_{c}") for c in PROFILE_COLUMNS], F.lit(True).alias("known"))
    j = landed.join(old, "user_id", "left")
    changed = [
        F.when(F.coalesce(F.col(f"old_{c}"), F.lit("")) != F.col(c), F.lit(c)) for c in PROFILE_COLUMNS
    ]
    filled = [F.when(F.col(c) != "", F.lit(c)) for c in PROFILE_COLUMNS]
    is_new = F.col("known").isNull()
    changed_cols = F.filter(F.array(*changed), lambda x: x.isNotNull())
    new_cols = F.filter(F.array(*filled), lambda x: x.isNotNull())
    status = F.when(is_new, "new").when(F.size(changed_cols) > 0, "changed").otherwise("same")
    return j.select(
        "user_id",
        status.alias("status"),
        F.when(is_new, new_cols).otherwise(changed_cols).alias("changed_columns"),
    )


# Where each feed's items keep their ids: field names, document shape, path to the items, path to the id.
ITEM_IDS = {
    "reservations": (("reservationId",), "array<struct<reservationId:variant>>", (), ("reservationId",)),
    "vouchers": (
        S.VOUCHER_KEYS + ("id",),
        "struct<data:struct<viewer:struct<creditVouchers:struct<edges:array<struct<node:struct<id:variant>>>>>>>",
        ("data", "viewer", "creditVouchers", "edges"),
        ("node", "id"),
    ),
}


def _member(c: Column, path: tuple[str, ...]) -> Column:
    for name in path:
        c = c.getField(name)
    return c


def repeated_feed_items(pages: DataFrame, checks: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Items occurring more than once in complete reservations or vouchers feeds.

    The id is reservationId when it is a JSON integer, node.id when it is a
    JSON string; only the id is parsed as a variant, which keeps its JSON
    type. Of a field that an item repeats, the last one counts. Counting is
    per (user_id, feed, id) first, so a hot feed is combined map-side.
    """
    parts = []
    for feed, (keys, schema, to_items, to_id) in ITEM_IDS.items():
        keys_kept = loadable_pages(checks, _summary(checks, summary), feed).select("user_id", "feed", "page_cursor")
        loaded = P.latest_pages(pages.filter(F.col("feed") == feed)).join(
            keys_kept, ["user_id", "feed", "page_cursor"], "left_semi"
        )
        document = F.from_json(J.canonical_keys(F.col("body"), keys), schema)
        items = loaded.select("user_id", F.lit(feed).alias("feed"), F.explode(_member(document, to_items)).alias("item"))
        raw_id = _member(F.col("item"), to_id)
        kind = F.schema_of_variant(raw_id)
        if feed == "reservations":
            has_id = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL(") & ~F.to_json(raw_id).contains(".")
        else:
            has_id = kind == "STRING"
        item_id = F.when(has_id, F.try_variant_get(raw_id, "$", "string"))
        parts.append(items.select("user_id", "feed", item_id.alias("item_id")))
    ids = parts[0].unionByName(parts[1])
    per_id = ids.groupBy("user_id", "feed", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("user_id", "feed").agg(
        F.sum("n").cast("bigint").alias("items"),
        F.coalesce(F.sum(F.when(F.col("item_id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("without_id"),
        F.count(F.col("item_id")).cast("bigint").alias("distinct_ids"),
        (
            F.coalesce(F.sum(F.when(F.col("item_id").isNotNull(), F.col("n"))), F.lit(0))
            - F.count(F.col("item_id"))
        ).cast("bigint").alias("repeated"),
    )
