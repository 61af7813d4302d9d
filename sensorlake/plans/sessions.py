"""Joining the split recordings of a session into one continuous recording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.session import new_work_dir, write_tasks
from sensorlake.sinks.tables import WRITE_CHUNK, staged
from sensorlake.sources.tables import read_table

# A split is named after its session, with its number behind.
SPLIT_NAME = r"(?s)^(.*)_([0-9]{1,9})\.bag\z"
# Width of the time slices whose messages one task orders (10 minutes).
SLICE_NS = 600_000_000_000


def session_of(name: str) -> tuple[Column, Column]:
    """Session and split number of a recording's name; a recording that is no split is a session of its own, with number 0."""
    split = F.col(name).rlike(SPLIT_NAME)
    return (F.when(split, F.regexp_extract(name, SPLIT_NAME, 1)).otherwise(F.col(name)),
            F.when(split, F.regexp_extract(name, SPLIT_NAME, 2).cast("int")).otherwise(F.lit(0)))


def merge_sessions(spark: SparkSession, root: str, out: str | None = None, slice_ns: int = SLICE_NS) -> DataFrame:
    """Write every session's messages as one recording in time order, and report where each split went.

    ``out`` is a new folder for the recordings: one partition per session, with the messages' own columns behind ``position``.
    By default it lies below the checkpoint folder.
    """
    out = out or new_work_dir(spark, "merged-sessions")
    # The two tables number their messages separately; sensor messages come first among equals.
    sensors, payloads = (read_table(spark, root, t).withColumn("_table", F.lit(k)) for k, t in enumerate(("bag_messages", "payload_messages")))
    key = ["bag_file_name", "_table", "msg_index"]
    session, number = session_of("bag_file_name")
    light = [*key, "record_time_ns"]
    messages = (sensors.select(*light).unionByName(payloads.select(*light)).dropDuplicates(key)
                .select("*", session.alias("session"), number.alias("split_number"))
                .withColumn("_slice", F.col("record_time_ns") - F.pmod("record_time_ns", F.lit(slice_ns))))
    # Messages are numbered within slices of time, each behind the count of all earlier ones.
    before = Window.partitionBy("session").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = messages.groupBy("session", "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        "session", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    order = Window.partitionBy("session", "_slice").orderBy("record_time_ns", "split_number", *key)
    position = F.col("_offset") + F.row_number().over(order) - 1
    numbered = messages.join(offsets, ["session", "_slice"]).select(*key, "session", "split_number", position.cast("bigint").alias("position"))
    numbered = staged(numbered, new_work_dir(spark, "session-order"))

    whole = sensors.unionByName(payloads, allowMissingColumns=True).join(numbered.drop("split_number"), key).dropDuplicates(key)
    columns = [c for c in whole.columns if c not in ("session", "position", "_table")]
    chunk = F.floor(F.col("position") / F.lit(WRITE_CHUNK))
    tasks = write_tasks(spark)
    laid_out = whole.select("session", "position", *columns).repartition(*([tasks] if tasks else []), "session", chunk)
    laid_out.sortWithinPartitions("session", "position").write.partitionBy("session").parquet(out)

    splits = numbered.groupBy("session", "bag_file_name", "split_number").agg(
        F.count(F.lit(1)).alias("message_count"), F.min("position").alias("first_position"), F.max("position").alias("last_position"))
    numbers = splits.select("session", "split_number").distinct()
    gap = F.col("split_number") - F.lag("split_number").over(Window.partitionBy("session").orderBy("split_number")) - 1
    return splits.join(numbers.withColumn("missing_before", F.coalesce(gap, F.lit(-1))), ["session", "split_number"]).select(
        "session", "bag_file_name", "split_number", "missing_before", "message_count", "first_position", "last_position")


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

MERGED_SPLITS_SQL = r"""WITH m AS (SELECT DISTINCT bag_file_name, 0 AS source, msg_index, record_time_ns FROM bag_messages
  UNION ALL SELECT DISTINCT bag_file_name, 1, msg_index, record_time_ns FROM payload_messages),
s AS (SELECT *, regexp_matches(bag_file_name, '_[0-9]{1,9}\.bag$') AS split FROM m),
n AS (SELECT bag_file_name, source, msg_index, record_time_ns, CASE WHEN split THEN regexp_replace(bag_file_name, '_[0-9]{1,9}\.bag$', '') ELSE bag_file_name END AS session,
  CASE WHEN split THEN CAST(regexp_extract(bag_file_name, '_([0-9]{1,9})\.bag$', 1) AS INTEGER) ELSE 0 END AS split_number FROM s),
p AS (SELECT *, row_number() OVER (PARTITION BY session ORDER BY record_time_ns, split_number, bag_file_name, source, msg_index) - 1 AS position FROM n),
r AS (SELECT session, bag_file_name, split_number, count(*) AS message_count, min(position) AS first_position, max(position) AS last_position FROM p GROUP BY ALL)
SELECT session, bag_file_name, split_number,
  CAST(coalesce(split_number - (SELECT max(o.split_number) FROM r o WHERE o.session = r.session AND o.split_number < r.split_number) - 1, -1) AS INTEGER) AS missing_before,
  message_count, first_position, last_position FROM r"""
