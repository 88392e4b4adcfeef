"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder
the cluster names in ``spark.checkpoint.dir``. Only where that is unset (a
local run) does the work folder fall back to the session's warehouse folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions, and turn a shuffle join into a broadcast only when
    # the side's measured size is below the threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ridestats", **conf: str) -> SparkSession:
    """A session with the recommended settings; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, a local session gets a folder under its warehouse,
    and a cluster an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = os.path.join(warehouse.removeprefix("file:"), "_ridestats_checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "ridestats", f"{name}-{uuid.uuid4().hex}")


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one decoded table feeds several results of the same job; the
    data goes to the shared checkpoint folder, so a lost executor does not
    force the decoding to run again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Compute ``df`` once, keep it as a Parquet table in the work folder, and return it as written.

    For wide tables that several results read in part: each reads only its
    columns. A checkpoint works its rows out twice, once to count them, and
    gives every reader whole rows.
    """
    path = work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
