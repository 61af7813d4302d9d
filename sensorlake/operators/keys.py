"""Surrogate keys: recording and station dimensions, first-seen numbering, row ids.

Dimension tables (recordings, base stations) hold one row per distinct name,
so numbering them is a sort over a small set.  Fact-table row ids are
numbered without ever sorting a whole recording in one task: rows are cut
into chunks of at most ``ROW_ID_CHUNK`` consecutive message positions, each
chunk is numbered locally and shifted by the count of all earlier chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.names import strip_quotes
from sensorlake.specs import specs_of_kind

# Message positions per numbering chunk: bounds the rows one window task sorts.
ROW_ID_CHUNK = 1 << 20

GGA_TOPICS = [s.topic for s in specs_of_kind("gga")]


def rank_distinct(names: DataFrame, name_col: str, id_col: str, *order) -> DataFrame:
    """1-based ids for distinct rows of a dimension-sized frame, in ``order``.

    The frame holds one row per distinct name, so the single ordered window
    runs over the dimension's size, never over fact rows.
    """
    order_cols = order or (F.col(name_col),)
    w = Window.orderBy(*order_cols)
    return names.withColumn(id_col, F.row_number().over(w).cast("int"))


def recordings_dimension(names: DataFrame) -> DataFrame:
    """``(bag_file_name, bag_files_id)``: ids by ascending byte order of name."""
    return rank_distinct(names.select("bag_file_name").distinct(), "bag_file_name", "bag_files_id")


def station_name(base_station_id) -> F.Column:
    """Station name of a fix: ``BaseStationID`` without leading/trailing double quotes."""
    return strip_quotes(base_station_id)


def gga_station_names(messages: DataFrame) -> DataFrame:
    """``(bag_file_name, msg_index, record_time_ns, base_station_name)`` of GGA messages."""
    return (messages.where(F.col("topic").isin(GGA_TOPICS))
            .select("bag_file_name", "msg_index", "record_time_ns",
                    station_name(F.col("gga.BaseStationID")).alias("base_station_name")))


def stations_dimension(station_rows: DataFrame) -> DataFrame:
    """``(base_station_name, base_station_messages_id)``: ids by ascending byte order."""
    names = station_rows.where(F.col("base_station_name").isNotNull()).select("base_station_name").distinct()
    return rank_distinct(names, "base_station_name", "base_station_messages_id")


def first_seen(station_rows: DataFrame) -> DataFrame:
    """Each distinct name with its first appearance, least ``(record_time_ns, bag, msg_index)``.

    A grouped ``min`` of a struct: partial aggregation runs before the
    shuffle, so a name that appears in a third of all rows costs one row per task.
    """
    first = (station_rows.where(F.col("base_station_name").isNotNull())
             .groupBy("base_station_name")
             .agg(F.min(F.struct("record_time_ns", "bag_file_name", "msg_index")).alias("_first")))
    return first.select("base_station_name",
                        F.col("_first.record_time_ns").alias("first_record_time_ns"),
                        F.col("_first.bag_file_name").alias("first_bag_file_name"),
                        F.col("_first.msg_index").alias("first_msg_index"))


def encode_first_seen(station_rows: DataFrame) -> DataFrame:
    """Number names 1, 2, 3 by first appearance; a repeated name keeps its first id."""
    fs = first_seen(station_rows)
    ranked = rank_distinct(fs, "base_station_name", "id",
                           F.col("first_record_time_ns"), F.col("first_bag_file_name"), F.col("first_msg_index"))
    return ranked.select("base_station_name", "id", "first_bag_file_name", "first_msg_index")


def new_keys(stored: DataFrame, candidates: DataFrame, name_col: str, id_col: str, *order) -> DataFrame:
    """Ids for candidate names the stored dimension lacks: ``max(stored id) + 1`` upward in ``order``.

    ``stored`` must be a dimension read back from storage, so existing ids are
    fixed; matching is exact and case-sensitive.
    """
    fresh = candidates.join(stored.select(name_col), name_col, "left_anti")
    top = stored.agg(F.max(id_col)).first()[0] or 0
    ranked = rank_distinct(fresh, name_col, "_rank", *order)
    return ranked.select(name_col, (F.lit(int(top)) + F.col("_rank")).cast("int").alias(id_col),
                         *[c for c in fresh.columns if c != name_col])


def assign_row_ids(rows: DataFrame, group_col: str = "bag_files_id", position_col: str = "msg_index",
                   start=0, id_col: str = "id", partition_by: str | None = None) -> DataFrame:
    """Number rows ``start + 1 .. start + N`` by ``(group_col, position_col)``, with no gaps.

    Positions must be unique within a group.  Ids do not depend on
    partitioning: each chunk of ``ROW_ID_CHUNK`` positions is numbered by a
    window of bounded size, then offset by the running count of earlier
    chunks (a small aggregate).  With ``partition_by`` (for example a table
    name) numbering restarts for each of its values; ``start`` may then be a
    column holding each value's starting point.
    """
    parts = [partition_by] if partition_by else []
    keyed = rows.withColumn("_chunk", F.floor(F.col(position_col) / F.lit(ROW_ID_CHUNK)).cast("bigint"))
    counts = keyed.groupBy(*parts, group_col, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy(group_col, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, group_col, "_chunk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_offset"))
    local = Window.partitionBy(*parts, group_col, "_chunk").orderBy(position_col)
    base = start if isinstance(start, F.Column) else F.lit(start)
    return (keyed.join(offsets, [*parts, group_col, "_chunk"])
            .withColumn(id_col, (base + F.col("_offset") + F.row_number().over(local)).cast("bigint"))
            .drop("_chunk", "_offset"))
