"""Reading the raw input tables.

The ingest jobs receive a recording's messages already decoded into envelope
rows (``bag_messages``: one row per message, typed structs per message type;
``payload_messages``: LiDAR and camera payload bytes), a listing of the file
share (``bag_listing``), per-topic CSV dumps (``topic_csv_files``) and a small
trip and equipment catalog.  Each table is one Parquet dataset below a root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_KEY = ("bag_file_name", "msg_index")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def distinct_messages(df: DataFrame, *columns: str) -> DataFrame:
    """Project ``columns`` and keep one row per message ``(bag_file_name, msg_index)``.

    Rows equal in the message key are exact copies, so any one may be kept;
    the projection happens first so only the needed columns are shuffled.
    """
    cols = list(dict.fromkeys([*MESSAGE_KEY, *columns]))
    return df.select(*cols).dropDuplicates(list(MESSAGE_KEY))


def all_envelopes(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Envelope columns of every message of both message tables (not deduplicated)."""
    cols = ["bag_file_name", "msg_index", "topic", "msg_type", "record_time_ns", *extra]
    bm = read_table(spark, root, "bag_messages").select(*cols)
    pm = read_table(spark, root, "payload_messages").select(*cols)
    return bm.unionByName(pm)


def distinct_envelopes(spark: SparkSession, root: str, *extra: str, topics=None) -> DataFrame:
    """Envelopes of every distinct message of both tables, or of those on ``topics``.

    Copies of a message occur within one table; the two tables number their
    messages independently, so the same ``(bag_file_name, msg_index)`` can name
    a sensor message and a payload message.  Each table is deduplicated on its
    own, then the two are unioned.
    """
    cols = ["bag_file_name", "msg_index", "topic", "msg_type", "record_time_ns", *extra]
    on_topics = F.lit(True) if topics is None else F.col("topic").isin(list(topics))
    bm, pm = (distinct_messages(read_table(spark, root, t).where(on_topics).select(*cols), *cols)
              for t in ("bag_messages", "payload_messages"))
    return bm.unionByName(pm)


def recording_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct recording names of both message tables."""
    bm = read_table(spark, root, "bag_messages").select("bag_file_name")
    pm = read_table(spark, root, "payload_messages").select("bag_file_name")
    return bm.unionByName(pm).distinct()


def filter_topics(df: DataFrame, topics) -> DataFrame:
    """Keep messages whose topic is in ``topics`` (exact, case-sensitive)."""
    return df.where(F.col("topic").isin(list(topics)))
