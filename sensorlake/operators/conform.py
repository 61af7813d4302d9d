"""Conform decoded messages of a registered topic to its typed table.

One ``select`` per message kind projects the fields the spec names, lifts the
header stamp, adds receiver time where the table has one, and resolves the
recording (and for GGA the base-station) surrogate keys by joining small
dimensions.  No Python runs per row: everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.times import gps_time, publish_time, record_time_seconds
from sensorlake.operators.keys import station_name
from sensorlake.sinks.tables import staged
from sensorlake.sources.tables import distinct_messages
from sensorlake.specs import KINDS, REGISTERED, TIME_COLUMNS, CustomTopicSpec, TopicSpec, specs_of_kind

KEY_COLUMNS = ("bag_file_name", "msg_index", "bag_files_id")


def antenna_of_topic(specs: list[TopicSpec]) -> Column:
    """CASE expression mapping each topic of ``specs`` to its antenna."""
    expr = None
    for s in specs:
        expr = (F.when(F.col("topic") == s.topic, F.lit(s.antenna)) if expr is None
                else expr.when(F.col("topic") == s.topic, F.lit(s.antenna)))
    return expr


def time_columns(secs: str = "_secs", nsecs: str = "_nsecs", record_ns: str = "record_time_ns") -> list[Column]:
    """``ros_seconds, ros_nanoseconds, ros_publish_time, ros_record_time`` from the stamp and record time."""
    return [F.col(secs).cast("bigint").alias("ros_seconds"),
            F.col(nsecs).cast("bigint").alias("ros_nanoseconds"),
            publish_time(secs, nsecs).alias("ros_publish_time"),
            record_time_seconds(record_ns).alias("ros_record_time")]


def project_fields(specs: list[TopicSpec]) -> list[Column]:
    """Field projection for one message kind: the struct's fields cast to the table types."""
    spec = specs[0]
    cols = [F.col(f"{spec.struct}.{f.source}").cast(f.dtype).alias(f.column) for f in spec.fields]
    if spec.station:
        cols.append(station_name(F.col(f"{spec.struct}.BaseStationID")).alias("_station"))
    return cols


def routed_messages(messages: DataFrame, specs: list[TopicSpec]) -> DataFrame:
    """Distinct messages on the topics of ``specs`` with the projected fields."""
    topics = [s.topic for s in specs]
    projected = messages.where(F.col("topic").isin(topics)).select(
        "bag_file_name", "msg_index", "topic", "record_time_ns",
        F.col("header.stamp.secs").alias("_secs"), F.col("header.stamp.nsecs").alias("_nsecs"),
        *project_fields(specs))
    return distinct_messages(projected, *projected.columns)


def output_columns(spec: TopicSpec, keep_station: bool = False) -> list[str]:
    cols = list(KEY_COLUMNS)
    if spec.antenna is not None:
        cols.append("antenna")
    if spec.station:
        cols.append("base_station_messages_id")
        if keep_station:
            cols.append("base_station_name")
    return cols + spec.measure_columns + list(TIME_COLUMNS)


def finish(routed: DataFrame, specs: list[TopicSpec], recordings: DataFrame,
           stations: DataFrame | None = None, keep_station: bool = False) -> DataFrame:
    """Attach keys, derived columns and table column order to routed rows."""
    spec = specs[0]
    df = routed.join(recordings, "bag_file_name", "left")
    if spec.antenna is not None:
        df = df.withColumn("antenna", antenna_of_topic(specs))
    if spec.gps_time:
        df = df.withColumn("gpstime", gps_time("gpssecs", "gpsmicrosecs"))
    if spec.station:
        if stations is None:
            raise ValueError("GGA conforming needs the station dimension")
        df = (df.join(stations.withColumnRenamed("base_station_name", "_station"), "_station", "left")
              .withColumnRenamed("_station", "base_station_name"))
    df = df.select(*[c for c in df.columns if c not in TIME_COLUMNS], *time_columns())
    return df.select(*output_columns(spec, keep_station))


def conform_kind(messages: DataFrame, kind: str, recordings: DataFrame,
                 stations: DataFrame | None = None, keep_station: bool = False) -> DataFrame:
    """Conform every topic of one message kind (``gga``, ``gst``, ``vtg``, ``encoder``, ``trigger``, ``scan``).

    ``recordings`` is ``(bag_file_name, bag_files_id)``; ``stations`` is
    ``(base_station_name, base_station_messages_id)`` and is needed for GGA.
    One row per distinct message; nothing is dropped and NULL fields stay NULL.
    """
    specs = specs_of_kind(kind)
    return finish(routed_messages(messages, specs), specs, recordings, stations, keep_station)


# Column of the staged registered messages naming each message's kind; the stage is partitioned by it.
KIND_COLUMN = "kind"


def kind_of_topic() -> Column:
    """CASE expression mapping each registered topic to its message kind."""
    expr = None
    for s in REGISTERED:
        expr = (F.when(F.col("topic") == s.topic, F.lit(s.kind)) if expr is None
                else expr.when(F.col("topic") == s.topic, F.lit(s.kind)))
    return expr


def registered_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages of every registered topic with all field structs and their kind, deduplicated once."""
    topics = [s.topic for s in REGISTERED]
    structs = list(dict.fromkeys(s.struct for s in REGISTERED))
    projected = messages.where(F.col("topic").isin(topics)).select(
        "bag_file_name", "msg_index", "topic", "record_time_ns",
        F.col("header.stamp.secs").alias("_secs"), F.col("header.stamp.nsecs").alias("_nsecs"), *structs)
    return distinct_messages(projected, *projected.columns).withColumn(KIND_COLUMN, kind_of_topic())


def stage_registered(messages: DataFrame, path: str) -> DataFrame:
    """``registered_messages`` written once to ``path`` partitioned by kind, and read back.

    Jobs that conform every kind several times (verdicts, publish, quarantine)
    then read only the folder of the kind at hand.
    """
    return staged(registered_messages(messages), path, [KIND_COLUMN])


def conform_all(messages: DataFrame | None, recordings: DataFrame, stations: DataFrame,
                keep_station: bool = False, base: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every message kind conformed.

    Without ``base`` each kind filters its own topics before deduplicating, so
    every message is shuffled once, with only its kind's fields (the topic
    filter cannot move below a deduplication on its own).  ``base`` may pass
    the result of ``stage_registered`` (for a job that reads every kind several
    times); each kind then reads only its partition of the stage.
    """
    out = {}
    for kind in KINDS:
        specs = specs_of_kind(kind)
        if base is None:
            routed = routed_messages(messages, specs)
        else:
            rows = base.where(F.col(KIND_COLUMN) == kind) if KIND_COLUMN in base.columns else base
            routed = rows.where(F.col("topic").isin([s.topic for s in specs])).select(
                "bag_file_name", "msg_index", "topic", "record_time_ns", "_secs", "_nsecs", *project_fields(specs))
        out[kind] = finish(routed, specs, recordings, stations if kind == "gga" else None, keep_station)
    return out


def table_name_of(spec: TopicSpec) -> Column:
    """Target table name of a conformed row of ``spec``'s kind (antenna-specific for GPS)."""
    if spec.antenna is None:
        return F.lit(spec.table)
    return F.concat(F.lit("gps_spark_fun_"), F.col("antenna"), F.lit(f"_{spec.kind}"))


def conform_custom(messages: DataFrame, spec: CustomTopicSpec, recordings: DataFrame) -> DataFrame:
    """Conform an unregistered topic from a user spec through the same steps as built-in topics."""
    projected = messages.where(F.col("topic") == spec.topic).select(
        "bag_file_name", "msg_index", "record_time_ns",
        F.col("header.stamp.secs").alias("_secs"), F.col("header.stamp.nsecs").alias("_nsecs"),
        *[F.expr(expr).alias(col) for col, expr in spec.columns])
    routed = distinct_messages(projected, *projected.columns)
    df = routed.join(recordings, "bag_file_name", "left")
    return df.select(*KEY_COLUMNS, *[c for c, _ in spec.columns], *time_columns())


def by_table(conformed: DataFrame, specs: list[TopicSpec]) -> dict[str, DataFrame]:
    """Split a multi-antenna frame into one frame per table (stored column order)."""
    out = {}
    for s in specs:
        part = conformed
        if s.antenna is not None:
            part = part.where(F.col("antenna") == s.antenna).drop("antenna")
        out[s.table] = part
    return out
