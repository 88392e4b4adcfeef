"""Published tables in buckets: what a refresh writes, and what older readers see."""

from __future__ import annotations

import os

import support
from pyspark.sql import functions as F

from ridestats.sources.buckets import BucketedTables


def folders_written(root: str) -> set[tuple[str, str]]:
    """(table, bucket) for each folder that holds rows."""
    found = set()
    for folder, _, files in os.walk(os.path.join(root, "data")):
        if any(f.endswith(".parquet") for f in files):
            found.add((folder, os.path.basename(folder)))
    return found


def tables_of(spark, accounts: int):
    trips = spark.range(accounts * 3).select((F.col("id") % accounts).alias("user_id"), F.col("id").alias("start_s"))
    return {"trips": trips, "users": spark.range(accounts).select(F.col("id").alias("user_id"), F.lit("old").alias("name"))}


def test_one_account_writes_one_bucket_of_each_table(spark, scratch_dir):
    first = BucketedTables.create(spark, scratch_dir, tables_of(spark, 200), buckets=16)
    old = first.publish()
    assert len(folders_written(scratch_dir)) == 32
    before = folders_written(scratch_dir)

    account = spark.createDataFrame([(7,)], "user_id bigint")
    new = BucketedTables.open(spark, scratch_dir)
    new = new.replace("users", account, account.withColumn("name", F.lit("new")))
    new = new.replace("trips", account, spark.createDataFrame([(7, 1000)], "user_id bigint, start_s bigint"))
    assert len(folders_written(scratch_dir) - before) == 2
    # Not published yet: readers still get the old rows.
    assert BucketedTables.open(spark, scratch_dir).read("users", account).first()["name"] == "old"
    new.publish()

    now, then = BucketedTables.open(spark, scratch_dir), BucketedTables.open(spark, scratch_dir, old)
    assert support.spark_rows(then.read("trips")) == support.spark_rows(tables_of(spark, 200)["trips"])
    assert [tuple(r) for r in now.read("trips", account).collect()] == [(7, 1000)]
    assert now.read("trips").count() == 598 and now.read("users").filter("name = 'old'").count() == 199


def test_accounts_come_and_go(spark, scratch_dir):
    empty = {name: rows.limit(0) for name, rows in tables_of(spark, 2).items()}
    tables = BucketedTables.create(spark, scratch_dir, empty, buckets=4)
    tables.publish()
    tables = BucketedTables.open(spark, scratch_dir)
    assert tables.read("users").count() == 0 and tables.read("users").columns == ["user_id", "name"]
    some = tables_of(spark, 5)["users"]
    added = tables.replace("users", some.select("user_id"), some)
    assert added.read("users").count() == 5
    gone = added.replace("users", some.select("user_id"), some.limit(0))
    assert gone.read("users").count() == 0 and set(gone.folders["users"]) == {None}
    assert added.replace("users", some.limit(0).select("user_id"), some.limit(0)) is added


def test_a_layer_holds_only_the_accounts_that_it_replaces(spark, scratch_dir):
    old = BucketedTables.create(spark, scratch_dir, tables_of(spark, 200), buckets=4)
    accounts = spark.createDataFrame([(7, 1), (8, 1), (7, 2)], "user_id bigint, layer int")
    rows = spark.createDataFrame([(7, 1000, 1), (7, 2000, 2)], "user_id bigint, start_s bigint, layer int")
    new = old.add_layers("trips", accounts, rows)
    written = spark.read.parquet(*new.layers["trips"].values())
    assert {r["user_id"] for r in written.collect()} == {7, 8} and new.folders == old.folders

    first, last = (BucketedTables.open(spark, scratch_dir, new.up_to(n).publish()) for n in (1, 2))
    some = spark.createDataFrame([(7,), (8,)], "user_id bigint")
    assert [tuple(r) for r in first.read("trips", some).collect()] == [(7, 1000)]
    assert [tuple(r) for r in last.read("trips", some).collect()] == [(7, 2000)]
    assert old.read("trips").count() == 600 and last.read("trips").count() == 595

    merged = last.replace("trips", some.filter("user_id = 8"), rows.filter("layer = 1").selectExpr("8L user_id", "start_s"))
    assert merged.read("trips").count() == 596 and not merged.layers["trips"]
