"""Assigning documents to shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone, with
no table of ring positions. When a shard is added, documents move only into
the new shard, and only the share that it needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridestats.llm.common import unused

#: Rows that one task numbers at a time within a shard.
ROWS_PER_RUN = 50_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: the last jump target below ``shards``.

    A key's jump targets grow by a random factor each time, drawn from a
    linear congruential generator that the key seeds, so that the chance of
    a jump to shard n is 1 / (n + 1).
    """
    state = keys.astype(np.uint64)
    shard, target = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.float64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = target[moving].astype(np.int64)
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        target[moving] = np.floor((shard[moving] + 1) * (2.0**31 / draw))
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a 64-bit key column."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards).astype(np.int32))

    return jump(key)


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, ``slot`` and ``grown_shard``, replacing columns of these names.

    ``slot`` numbers a shard's rows from 0 without gaps, in the order of the
    key's hash. ``grown_shard`` is the shard once there is one more. Rows
    with a null key share one shard; repeated keys share a shard and get
    slots of their own. An empty table gives an empty table.

    The slots come from counts of short runs of rows, so no task orders a
    whole shard.
    """
    docs = docs.drop("shard", "slot", "grown_shard")
    hashed, run = unused(docs, "key_hash"), unused(docs, "run")
    base, first = unused(docs, "base"), unused(docs, "first_slot")
    runs = max(1, docs.count() // ROWS_PER_RUN)
    placed = (
        docs.withColumn(hashed, F.xxhash64(F.col(key)))
        .withColumn("shard", shard_of(F.col(hashed), shards))
        .withColumn("grown_shard", shard_of(F.col(hashed), shards + 1))
        .withColumn(run, F.pmod(F.xxhash64(F.lit(1), F.col(key)), F.lit(runs)).cast("int"))
    )
    sizes = placed.groupBy("shard", run).agg(F.count("*").alias(base))
    starts = sizes.select(
        "shard",
        run,
        (F.sum(base).over(Window.partitionBy("shard").orderBy(run)) - F.col(base)).alias(first),
    )
    in_run = F.row_number().over(Window.partitionBy("shard", run).orderBy(hashed)) - 1
    return (
        placed.withColumn(base, in_run)
        .join(starts, ["shard", run])
        .withColumn("slot", (F.col(first) + F.col(base)).cast("long"))
        .select(*docs.columns, "shard", "slot", "grown_shard")
    )
