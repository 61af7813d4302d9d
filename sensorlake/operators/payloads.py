"""Payload indexes for 3D LiDAR packets and camera frames.

The index keeps a content hash, size and times per distinct payload, never
the bytes.  Hash and size are computed in the scan stage, so the payload
bytes never enter a shuffle.  Keeping one message per hash is a grouped
``min`` over ``(record_time_ns, bag_file_name, msg_index, ...)`` with partial
aggregation, so a payload repeated in many messages costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.names import is_camera_recording
from sensorlake.functions.times import publish_time, record_time_seconds
from sensorlake.specs import LIDAR_TABLES


def _keep_first(rows: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    order = ["record_time_ns", "bag_file_name", "msg_index"]
    packed = F.struct(*order, *[c for c in fields if c not in order])
    first = rows.groupBy(*keys).agg(F.min(packed).alias("_k"))
    return first.select(*keys, *[F.col(f"_k.{c}").alias(c) for c in order + [c for c in fields if c not in order]])


def lidar_hashes(payloads: DataFrame) -> DataFrame:
    """Distinct LiDAR packet messages with ``table_name``, SHA-256 ``hash_tag`` and ``file_size``."""
    table = None
    for topic, name in LIDAR_TABLES:
        table = (F.when(F.col("topic") == topic, F.lit(name)) if table is None
                 else table.when(F.col("topic") == topic, F.lit(name)))
    rows = payloads.where(F.col("topic").isin([t for t, _ in LIDAR_TABLES]) & F.col("data").isNotNull()).select(
        "bag_file_name", "msg_index", "topic", table.alias("table_name"), "record_time_ns",
        F.col("header.stamp.secs").alias("secs"), F.col("header.stamp.nsecs").alias("nsecs"),
        F.sha2(F.col("data"), 256).alias("hash_tag"), F.octet_length("data").cast("bigint").alias("file_size"))
    return rows.dropDuplicates(["bag_file_name", "msg_index"])


def index_lidar_packets(payloads: DataFrame, recordings: DataFrame, equipment: DataFrame) -> DataFrame:
    """One row per LiDAR table and distinct payload, from its earliest message."""
    hashed = lidar_hashes(payloads)
    kept = _keep_first(hashed, ["table_name", "hash_tag"],
                       ["topic", "file_size", "secs", "nsecs"])
    mounts = (equipment.where(F.col("topic").isNotNull())
              .groupBy("topic").agg(F.max_by("mount_location", "valid_from").alias("location")))
    out = kept.join(recordings, "bag_file_name", "left").join(mounts, "topic", "left")
    return out.select("table_name", "hash_tag", "bag_files_id", "bag_file_name", "msg_index", "location",
                      "file_size", publish_time("secs", "nsecs").alias("file_time"),
                      F.col("secs").alias("ros_seconds"), F.col("nsecs").alias("ros_nanoseconds"),
                      publish_time("secs", "nsecs").alias("ros_publish_time"),
                      record_time_seconds("record_time_ns").alias("ros_record_time"))


def first_camera_frames(payloads: DataFrame) -> DataFrame:
    """The earliest message per camera topic and MD5 file name, with size and stamp."""
    rows = payloads.where(is_camera_recording("bag_file_name") & F.col("topic").contains("/image")
                          & F.col("data").isNotNull()).select(
        "bag_file_name", "msg_index", "topic", "record_time_ns",
        F.col("header.stamp.secs").alias("seconds"), F.col("header.stamp.nsecs").alias("nanoseconds"),
        F.md5(F.col("data")).alias("file_name"), F.octet_length("data").cast("bigint").alias("image_size"))
    rows = rows.dropDuplicates(["bag_file_name", "msg_index"])
    return _keep_first(rows, ["topic", "file_name"], ["image_size", "seconds", "nanoseconds"])


def index_camera_frames(payloads: DataFrame, recordings: DataFrame) -> DataFrame:
    """One row per camera topic and MD5 file name, from the earliest message with those bytes."""
    out = first_camera_frames(payloads).join(recordings, "bag_file_name", "left")
    return out.select("topic", "file_name", "bag_files_id", "bag_file_name", "msg_index", "image_size",
                      "seconds", "nanoseconds", publish_time("seconds", "nanoseconds").alias("time"),
                      record_time_seconds("record_time_ns").alias("record_time"))
