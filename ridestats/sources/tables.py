"""Reading and writing the typed Parquet tables.

A table lives at ``<folder>/<name>.parquet``. Reads select exactly the
columns of the table's schema (so Parquet column pruning applies) and
conform types: instants stored without a zone are read as UTC, never in the
session zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from ridestats.schemas import TABLES, struct_type


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select and cast the columns of ``ddl``; zone-less instants are taken as UTC."""
    schema = struct_type(ddl)
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        source = present.get(field.name)
        c = F.col(field.name)
        if isinstance(field.dataType, TimestampType) and isinstance(source, TimestampNTZType):
            c = F.timestamp_micros(_ntz_utc_micros(c))
        elif source != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _ntz_utc_micros(c):
    """Epoch microseconds of a TIMESTAMP_NTZ read as UTC, by zone-free parts."""
    day_micros = F.unix_date(c.cast("date")).cast("bigint") * F.lit(86_400_000_000)
    time_micros = (
        F.hour(c).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(c).cast("bigint") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint")
    )
    return day_micros + time_micros


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the project's tables, with the project's schema."""
    return conform(spark.read.parquet(table_path(folder, name)), TABLES[name])


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write a table as Parquet, replacing what is there.

    The write is one Spark job whose output is committed as a whole, and a
    rerun simply replaces it. The old table goes before the new one is
    written, so give a table that others read meanwhile a new folder.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
