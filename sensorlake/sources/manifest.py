"""Input manifest: which files on the share are recordings to ingest."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.names import is_bag_file, is_camera_recording


def input_manifest(listing: DataFrame, share_root: str = "/mnt/van_share") -> DataFrame:
    """Recording files directly inside a ``<share_root>/<YYYY-MM-DD>/`` day folder.

    A file counts when its name ends in ``.bag`` exactly (so ``.BAG`` and
    ``.bag.active`` do not) and is not just ``.bag``.
    """
    pattern = "^" + re.escape(share_root.rstrip("/")) + r"/[0-9]{4}-[0-9]{2}-[0-9]{2}/[^/]+$"
    return (listing
            .where(F.col("path").rlike(pattern))
            .where(is_bag_file("file_name"))
            .select("path", "file_name", "size_bytes", "modification_time"))


def listed_recordings(listing: DataFrame) -> DataFrame:
    """Listing rows whose file name is a recording name, wherever they sit."""
    return listing.where(is_bag_file("file_name"))


def classify_bags(listing: DataFrame) -> DataFrame:
    """Each listed recording file as ``camera`` or ``sensor`` by name length."""
    return (listed_recordings(listing)
            .select("path", "file_name",
                    F.length("file_name").cast("int").alias("name_length"),
                    F.when(is_camera_recording("file_name"), F.lit("camera")).otherwise(F.lit("sensor"))
                    .alias("kind")))


def list_share(spark: SparkSession, share_root: str) -> DataFrame:
    """List ``*.bag`` files below ``share_root`` as a listing table (path, size, time only).

    Uses the ``binaryFile`` source with the content column pruned, so no file is read.
    """
    df = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bag")
          .option("recursiveFileLookup", "true").load(share_root))
    return df.select(F.col("path"), F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
                     F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modification_time"))

