"""Stored tables: Parquet datasets partitioned by recording.

Writes hash-partition rows on ``(bag_files_id, <order column> div CHUNK)``
before the write, so one long recording is spread over several tasks and
files instead of landing in one task, and sort each task's rows by recording
and message order.  Reads filter on the partition column so only the
matching directories are listed and scanned.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import write_tasks

PARTITION_COLUMN = "bag_files_id"

# Rows of consecutive order values written by one task per recording (bounds task and file size).
WRITE_CHUNK = 1 << 18


def _order_column(df: DataFrame) -> str | None:
    for c in ("id", "msg_index"):
        if c in df.columns:
            return c
    return None


def _cols(partition_col) -> list[str]:
    return [partition_col] if isinstance(partition_col, str) else list(partition_col)


def layout_for_write(df: DataFrame, partition_col=PARTITION_COLUMN) -> DataFrame:
    """Hash-partition and sort rows so files follow recordings and message order.

    Each ``(partition, chunk)`` group lands in exactly one task, so every
    output folder gets one file per chunk however many tasks write.
    """
    parts = _cols(partition_col)
    order = _order_column(df)
    keys = [F.col(p) for p in parts]
    if order is not None:
        keys.append(F.floor(F.col(order) / F.lit(WRITE_CHUNK)))
    tasks = write_tasks(df.sparkSession)
    out = df.repartition(tasks, *keys) if tasks else df.repartition(*keys)
    return out if order is None else out.sortWithinPartitions(*parts, order)


def append_partitioned(df: DataFrame, path: str, partition_col=PARTITION_COLUMN) -> None:
    """Append rows to the table at ``path``, partitioned by ``partition_col``; never removes rows."""
    parts = _cols(partition_col)
    layout_for_write(df, parts).write.mode("append").partitionBy(*parts).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_col=PARTITION_COLUMN) -> None:
    """Overwrite only the partitions that ``df`` has rows for (dynamic partition overwrite)."""
    parts = _cols(partition_col)
    (layout_for_write(df, parts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def clear_partitions(spark: SparkSession, path: str, partitions: list[dict]) -> None:
    """Remove whole partitions of the table at ``path``, their folders included.

    Each is overwritten with no rows by a statement that names it, which a dynamic overwrite cannot do.
    Repeating it after a failure is harmless.
    """
    if not partitions:
        return
    name, keys = f"partitions_{uuid.uuid4().hex}", list(partitions[0])
    columns = spark.read.parquet(path).dtypes
    spark.sql(f"CREATE TABLE {name} ({', '.join(f'`{c}` {t}' for c, t in columns)}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({', '.join(keys)}) LOCATION '{path}'")
    try:
        nothing = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in columns if c not in keys)
        for values in partitions:
            spec = ", ".join(f"`{c}` = {v!r}" for c, v in values.items())
            # A partition the catalog does not know would get a new, empty folder.
            spark.sql(f"ALTER TABLE {name} ADD PARTITION ({spec})")
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")
    finally:
        # The table only gave the folder a name; dropping it leaves the files.
        spark.sql(f"DROP TABLE {name}")


def staged(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (a fresh folder in the shared work area) and return the stored copy.

    Frames read by several later passes are staged rather than cached: each
    pass reads only the columns and rows it needs, and a lost executor costs a
    re-read instead of recomputing the scan and shuffle behind the frame.
    With ``partition_by`` a pass that filters on those columns lists and reads
    only its own folders.
    """
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, path: str, partition_col: str = PARTITION_COLUMN) -> DataFrame:
    df = spark.read.parquet(path)
    if partition_col in df.columns:
        df = df.withColumn(partition_col, F.col(partition_col).cast("int"))
    return df


def read_where(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """All columns of the stored rows where ``column = value``; no rows for an unknown value."""
    df = spark.read.parquet(path)
    cond = F.lit(False) if value is None else (F.col(column) == F.lit(value))
    df = df.where(cond)
    if column == PARTITION_COLUMN:
        df = df.withColumn(column, F.col(column).cast("int"))
    return df
