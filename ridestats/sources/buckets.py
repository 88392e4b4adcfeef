"""Published tables in buckets of accounts, refreshed without rewriting the rest.

Tables are split by a hash of ``user_id``. A version is a list that names the
current folder of each bucket of each table. Replacing accounts writes new
folders for their buckets only; publishing the new list, a single commit, then
switches all tables at once. Folders are never changed or removed, so readers of
an older version go on undisturbed.

Where most buckets have a few accounts to replace, layers save copying the rest:
a layer holds its accounts' new rows only, and readers take each account from the
highest layer that has it, else from the buckets.

::

    <root>/data/<id>/<table>/bucket=<n>/...   rows, sorted by user_id
    <root>/data/<id>/<table>/part=<n>/...     a layer: accounts, and the rows they have from then on
    <root>/versions/...                       a row for each version, table and bucket or layer
"""

from __future__ import annotations

import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSIONS = "version string, published_at timestamp, name string, bucket int, folder string, columns string, layer int"


@dataclass(frozen=True)
class BucketedTables:
    """One version of the tables under ``root``.

    ``folders`` has the folder of each bucket by table, None for an empty
    bucket, and ``layers`` the folder of each layer by table and number. Every
    change gives a new version, which others see once it is published.
    """

    spark: SparkSession
    root: str
    columns: dict[str, StructType]
    folders: dict[str, list[str | None]]
    layers: dict[str, dict[int, str]] = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, root: str, tables: dict[str, DataFrame], buckets: int | None = None) -> BucketedTables:
        """A first version with the rows of ``tables``; each has a user_id.

        Later versions keep its number of buckets, by default the session's
        number of shuffle partitions.
        """
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        columns = {name: df.schema for name, df in tables.items()}
        version = cls(spark, root, columns, {name: [None] * buckets for name in tables})
        for name, rows in tables.items():
            version = version._with(name, range(buckets), rows)
        return version

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: str | None = None) -> BucketedTables:
        """The version published last, or another one by the name that ``publish`` returned."""
        versions = spark.read.schema(_VERSIONS).parquet(os.path.join(root, "versions"))
        version = version or versions.agg(F.max_by("version", "published_at")).first()[0]
        entries = versions.filter(F.col("version") == version).collect()
        columns = {e["name"]: StructType.fromJson(json.loads(e["columns"])) for e in entries}
        folders = {name: [None] * sum(e["name"] == name and e["layer"] is None for e in entries) for name in columns}
        layers = {name: {} for name in columns}
        for entry in entries:
            if entry["layer"] is None:
                folders[entry["name"]][entry["bucket"]] = entry["folder"]
            else:
                layers[entry["name"]][entry["layer"]] = entry["folder"]
        return cls(spark, root, columns, folders, layers)

    def publish(self) -> str:
        """Switch readers of ``root`` to this version, by adding one file; returns the version's name."""
        version = uuid.uuid4().hex
        entries = [
            (name, bucket, folder, self.columns[name].json(), None)
            for name, folders in self.folders.items()
            for bucket, folder in enumerate(folders)
        ]
        entries += [
            (name, None, folder, self.columns[name].json(), layer)
            for name, layers in self.layers.items()
            for layer, folder in layers.items()
        ]
        rows = self.spark.createDataFrame(entries, "name string, bucket int, folder string, columns string, layer int")
        rows = rows.select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"), "*")
        rows.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "versions"))
        return version

    def read(self, name: str, accounts: DataFrame | None = None) -> DataFrame:
        """A whole table, or its rows of ``accounts`` (user_id), for which only their buckets are read."""
        if accounts is None:
            rows, changes = self._rows(name, range(len(self.folders[name]))), self._changes(name)
        else:
            rows = self._rows(name, self._buckets_of(name, accounts)).join(accounts, "user_id", "left_semi")
            changes = self._changes(name).join(accounts, "user_id", "left_semi")
        if not self.layers.get(name):
            return rows
        newest = changes.groupBy("user_id").agg(F.max("layer").alias("layer"))
        changed = changes.filter("is_row").join(newest, ["user_id", "layer"], "left_semi").select(*rows.columns)
        return rows.join(newest, "user_id", "left_anti").unionByName(changed)

    def read_moments(self, name: str, moments: DataFrame) -> DataFrame:
        """The rows that accounts had when a layer was the highest one, for many layers at once.

        ``moments`` has an id, user_id and layer; each row comes with the id of its moment.
        """
        changes = self._changes(name)
        replaced = changes.select("user_id", F.col("layer").alias("replaced")).distinct()
        valid = F.max(F.when(F.col("replaced") <= F.col("layer"), F.col("replaced")))
        newest = moments.join(replaced, "user_id", "left").groupBy("id", "user_id").agg(valid.alias("layer"))
        changed = changes.filter("is_row").drop("is_row").join(newest, ["user_id", "layer"]).drop("layer")
        unchanged = newest.filter("layer is null").drop("layer")
        return self._rows(name, range(len(self.folders[name]))).join(unchanged, "user_id").unionByName(changed)

    def changed_rows(self, name: str) -> DataFrame:
        """Rows of the layers that differ from what their account had before, for a table with a row for each account."""
        columns = self.columns[name].names
        changes = self._changes(name).filter("is_row").drop("is_row")
        before = self._rows(name, range(len(self.folders[name]))).join(changes, "user_id", "left_semi")
        in_order = Window.partitionBy("user_id").orderBy(F.asc_nulls_first("layer"))
        row = F.struct(*columns)
        versions = before.withColumn("layer", F.lit(None).cast("int")).unionByName(changes)
        return versions.withColumn("same", row.eqNullSafe(F.lag(row).over(in_order))).filter("layer is not null and not same").drop("same")

    def add_layers(self, name: str, accounts: DataFrame, rows: DataFrame) -> BucketedTables:
        """The version in which ``rows`` take the place of all rows of ``accounts``, from their layer on.

        Both have a column ``layer``, with numbers that the table doesn't have
        yet. All layers are written in one job, and nothing else is copied.
        """
        path = os.path.join(self.root, "data", uuid.uuid4().hex, name)
        marks = accounts.select("user_id", "layer", F.lit(False).alias("is_row"))
        marked = rows.select(*self.columns[name].names, "layer", F.lit(True).alias("is_row")).unionByName(marks, True)
        marked.withColumn("part", F.col("layer")).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        written = self.spark.read.schema("user_id bigint, part int").parquet(path).select("part").distinct().collect()
        new = {row["part"]: os.path.join(path, f"part={row['part']}") for row in written}
        return replace(self, layers=self.layers | {name: self.layers.get(name, {}) | new})

    def up_to(self, layer: int) -> BucketedTables:
        """The version without the layers above ``layer``."""
        kept = {name: {n: folder for n, folder in layers.items() if n <= layer} for name, layers in self.layers.items()}
        return replace(self, layers=kept)

    def replace(self, name: str, accounts: DataFrame, rows: DataFrame) -> BucketedTables:
        """The version in which ``rows`` take the place of all rows of ``accounts`` in a table.

        ``rows`` belong to ``accounts``. Only the buckets of ``accounts`` are
        read and written; without accounts the table stays as it is.
        """
        touched = self._buckets_of(name, accounts)
        if not touched:
            return self
        if self.layers.get(name):
            whole = self._with(name, range(len(self.folders[name])), self.read(name))
            return replace(whole, layers=self.layers | {name: {}}).replace(name, accounts, rows)
        kept = self._rows(name, touched).join(accounts, "user_id", "left_anti")
        return self._with(name, touched, kept.unionByName(rows.select(*kept.columns)))

    def replace_each(self, changes: dict[str, tuple[DataFrame, DataFrame]]) -> BucketedTables:
        """``replace`` in several tables at the same time; ``changes`` has accounts and rows by table."""
        with ThreadPoolExecutor(len(changes)) as pool:
            versions = pool.map(lambda change: (change[0], self.replace(change[0], *change[1])), changes.items())
            versions = dict(versions)
        folders = self.folders | {name: version.folders[name] for name, version in versions.items()}
        return replace(self, folders=folders, layers=self.layers | {name: v.layers.get(name, {}) for name, v in versions.items()})

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(len(self.folders[name]))).cast("int")

    def _buckets_of(self, name: str, accounts: DataFrame) -> list[int]:
        return [row["bucket"] for row in accounts.select(self._bucket(name).alias("bucket")).distinct().collect()]

    def _rows(self, name: str, buckets) -> DataFrame:
        folders = [self.folders[name][b] for b in buckets if self.folders[name][b]]
        if not folders:
            return self.spark.createDataFrame([], self.columns[name])
        return self.spark.read.schema(self.columns[name]).parquet(*folders)

    def _changes(self, name: str) -> DataFrame:
        """The rows of all layers, and a row that only marks the account for each that a layer replaces."""
        columns = StructType([*self.columns[name].fields]).add("layer", "integer").add("is_row", "boolean")
        folders = self.layers.get(name, {}).values()
        return self.spark.read.schema(columns).parquet(*folders) if folders else self.spark.createDataFrame([], columns)

    def _with(self, name: str, buckets, rows: DataFrame) -> BucketedTables:
        """The version in which ``buckets`` of a table hold ``rows``.

        A bucket with very many rows is written by several tasks.
        """
        path = os.path.join(self.root, "data", uuid.uuid4().hex, name)
        dealt = rows.select(*self.columns[name].names, self._bucket(name).alias("bucket")).hint("rebalance", "bucket")
        dealt.sortWithinPartitions("bucket", "user_id").write.partitionBy("bucket").parquet(path)
        written = self.spark.read.schema("user_id bigint, bucket int").parquet(path).select("bucket").distinct().collect()
        filled = {row["bucket"] for row in written}
        folders = list(self.folders[name])
        for bucket in buckets:
            folders[bucket] = os.path.join(path, f"bucket={bucket}") if bucket in filled else None
        return replace(self, folders={**self.folders, name: folders})
