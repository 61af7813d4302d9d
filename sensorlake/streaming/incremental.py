"""Incremental ingest: load each newly listed recording exactly once.

The file-share scanner drops listing snapshots (Parquet files of
``path, file_name, size_bytes, modification_time``) into a folder.  A
Structured Streaming query reads that folder as a file stream and, for each
micro-batch, loads the new recordings with ``load_recordings``.  The stream
checkpoint records which listing files were consumed, so a restart loads only
new ones; a replayed batch replaces the same partitions and upserts the same
ingest-log rows, so it duplicates nothing.  ``parsed`` is set only after a
recording's fact rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.names import is_bag_file
from sensorlake.plans.jobs import load_recordings, table_exists
from sensorlake.session import new_work_dir
from sensorlake.sinks.tables import staged

LISTING_SCHEMA = "path string, file_name string, size_bytes bigint, modification_time timestamp"
LOG_SCHEMA = "bag_file_name string, bag_files_id int, bag_file_size bigint, time_started timestamp, time_ended timestamp, parsed boolean"


def listing_stream(spark: SparkSession, listing_dir: str, glob: str = "*.parquet") -> DataFrame:
    """The listing snapshots arriving in ``listing_dir`` as a stream of listing rows.

    A snapshot whose name matches ``glob`` is one Parquet file or a folder of them.  All files that wait
    make one batch: a recording that several of them name is loaded once, with the size of its earliest copy.
    """
    # A stream takes a plain path for a folder; a pattern, which the braces make of any name, may also mean a file.
    return spark.readStream.schema(LISTING_SCHEMA).parquet(f"{listing_dir.rstrip('/')}/{{{glob}}}")


def run_incremental(spark: SparkSession, root: str, stream: DataFrame, warehouse: str, checkpoint: str) -> None:
    """Drain ``stream`` (available files only), loading each batch's new recordings into ``warehouse``."""

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = (batch.where(is_bag_file("file_name"))
                .groupBy(F.col("file_name").alias("bag_file_name"))
                .agg(F.min_by("size_bytes", F.struct("modification_time", "path")).alias("bag_file_size")))
        # A later snapshot names old recordings again; those already parsed are not loaded twice.
        if table_exists(spark, f"{warehouse}/ingest_log"):
            parsed = spark.read.parquet(f"{warehouse}/ingest_log").where("parsed").select("bag_file_name")
            rows = staged(rows.join(parsed, "bag_file_name", "left_anti"), new_work_dir(spark, "new-recordings"))
        if rows.limit(1).count() == 0:
            return
        load_recordings(spark, root, warehouse, rows.select("bag_file_name"), rows)

    query = (stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ingest log: one row per loaded recording, none before the first load."""
    path = f"{warehouse}/ingest_log"
    if not table_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.parquet(path).select(
        "bag_file_name", F.col("bag_files_id").cast("int"), F.col("bag_file_size").cast("bigint"),
        "time_started", "time_ended", "parsed")


def ingest_incremental(spark: SparkSession, root: str, listing_dir: str | None = None,
                       glob: str = "bag_listing.parquet", warehouse: str | None = None) -> DataFrame:
    """Watch the listing folder and load new recordings once; returns the ingest log.

    The query is started twice on one checkpoint: the second start finds no
    new listing file and loads nothing, as a restart after a crash would.
    """
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    checkpoint = new_work_dir(spark, "incremental-checkpoint")
    for _ in range(2):
        run_incremental(spark, root, listing_stream(spark, listing_dir or root, glob), warehouse, checkpoint)
    return ingest_log(spark, warehouse)
