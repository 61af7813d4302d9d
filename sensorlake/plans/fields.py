"""Message field steps as jobs: flattening, field projection, renaming, alignment, time columns.

These are the single steps the conformers chain together, each exposed on its
own so a topic without a built-in conformer (or a new table layout) can be
assembled from them:

* ``flatten_topic``: every message of every topic, registered or not, as the
  flat per-topic dump layout (``Time``, header leaves, recorded field names).
* ``project_fields``: the fields a topic's table takes, with the header stamp
  lifted out; a field the message did not record is NULL.
* ``rename_columns``: recorded field names renamed to table column names.
* ``align_columns``: a conformed frame checked against its table's columns
  and put in table order.
* ``tag_recording``: each message tagged with its recording's surrogate id.
* ``publish_time``, ``gps_time``, ``record_time``: the three time columns.

``project_fields``, ``rename_columns`` and ``align_columns`` take every
registered message kind into one frame, or only the kind they are given.

Each reads whole input tables; the only shuffle is the one-row-per-message
deduplication (hash-partitioned on recording and position, so one long
recording spreads over many tasks), plus a join to the small recordings
dimension where an id is attached.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import gps_time as gps_seconds
from sensorlake.functions.times import publish_time as publish_seconds
from sensorlake.functions.times import record_time_seconds
from sensorlake.operators import flatten
from sensorlake.plans.conformed import RECORDINGS_SQL, conformed, conformed_sql, recordings
from sensorlake.sources.tables import MESSAGE_KEY, distinct_messages, read_table
from sensorlake.specs import KINDS, specs_of_kind


def message_structs(df: DataFrame) -> list[str]:
    """The per-kind field structs of the message table, in schema order."""
    return [k for k in KINDS if k in df.columns]


def flatten_topic(spark: SparkSession, root: str, topics=None) -> DataFrame:
    """Every distinct message (both tables) as flat columns: ``Time``, header leaves, recorded fields.

    One frame holds all topics; a column a topic does not have is NULL on its
    rows, so selecting one topic and its non-NULL columns gives that topic's
    own dump table.  ``topics`` optionally restricts the topics read.
    """
    bm = read_table(spark, root, "bag_messages")
    pm = read_table(spark, root, "payload_messages")
    if topics is not None:
        bm = bm.where(F.col("topic").isin(list(topics)))
        pm = pm.where(F.col("topic").isin(list(topics)))
    keys = ["bag_file_name", "msg_index", "topic"]
    flat_bm = bm.select(*keys, *flatten.flat_message_columns(bm, message_structs(bm)), "raw_text")
    flat_pm = pm.select(*keys, *flatten.flat_message_columns(pm, []), "data", "format")
    # Dotted names are not parsed again: deduplicate on the key directly.
    flat_bm = flat_bm.dropDuplicates(list(MESSAGE_KEY))
    flat_pm = flat_pm.dropDuplicates(list(MESSAGE_KEY))
    return flat_bm.unionByName(flat_pm, allowMissingColumns=True)


def _stamp() -> list[Column]:
    return [F.col("header.stamp.secs").alias("secs"), F.col("header.stamp.nsecs").alias("nsecs")]


def recorded_fields(kind: str) -> list[str]:
    """Recorded field names a kind's table takes (the station field included for GGA)."""
    spec = specs_of_kind(kind)[0]
    names = [f.source for f in spec.fields]
    return names + (["BaseStationID"] if spec.station else [])


def _every_kind(step: Callable[[str], DataFrame]) -> DataFrame:
    """The frames ``step`` gives for each registered kind as one, with ``kind`` last; columns a kind lacks are NULL on its rows."""
    frames = [step(k).withColumn("kind", F.lit(k)) for k in KINDS]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return rows.select(*[c for c in rows.columns if c != "kind"], "kind")


def project_fields(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """Distinct messages of the registered topics: envelope, stamp, and their table's fields by recorded name.

    A field missing from the message's recorded ``field_names`` is NULL, as
    is the stamp of a message without a header.  With ``kind``, only that
    kind's messages and fields, without the ``kind`` column.
    """
    if kind is None:
        return _every_kind(lambda k: project_fields(spark, root, k))
    specs = specs_of_kind(kind)
    struct = specs[0].struct
    bm = read_table(spark, root, "bag_messages").where(F.col("topic").isin([s.topic for s in specs]))
    picked = [F.when(F.array_contains("field_names", name), F.col(f"{struct}.{name}")).alias(name)
              for name in recorded_fields(kind)]
    rows = bm.select("bag_file_name", "msg_index", "topic", *_stamp(), *picked)
    return distinct_messages(rows, *rows.columns)


def rename_columns(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """The projected fields of every kind, or one, renamed from recorded field names to table column names."""
    if kind is None:
        return _every_kind(lambda k: rename_columns(spark, root, k))
    spec = specs_of_kind(kind)[0]
    mapping = {f.source: f.column for f in spec.fields}
    if spec.station:
        mapping["BaseStationID"] = "base_station_name"
    return project_fields(spark, root, kind).withColumnsRenamed(mapping)


def align_columns(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """Conformed rows of every kind, or one, checked against the stored table's columns and put in table order.

    Tables order the columns they share differently, so only the frame of a
    single ``kind`` has exactly its table's order.
    ``msg_index`` (and for GPS kinds the ``antenna`` that picks the table)
    passes through; the generated ``id`` is not part of an insert.  A frame
    with a missing or unknown column raises before any data is read.
    """
    if kind is None:
        return _every_kind(lambda k: align_columns(spark, root, k))
    spec = specs_of_kind(kind)[0]
    rows = conformed(spark, root, kind).drop("bag_file_name")
    return flatten.align_columns(rows, [c for c in spec.stored_columns if c != "id"], ("msg_index", "antenna"))


def _distinct_envelopes(spark: SparkSession, root: str, *extra) -> DataFrame:
    """Distinct messages of both tables (each deduplicated on its own) with ``extra`` columns."""
    frames = []
    for table in ("bag_messages", "payload_messages"):
        df = read_table(spark, root, table).select("bag_file_name", "msg_index", "topic", *extra)
        frames.append(distinct_messages(df, *df.columns))
    return frames[0].unionByName(frames[1])


def tag_recording(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct message with its recording's ``bag_files_id`` (32-bit, from the recordings dimension)."""
    env = _distinct_envelopes(spark, root)
    return env.join(recordings(spark, root), "bag_file_name", "left").select(
        "bag_file_name", "msg_index", "topic", F.col("bag_files_id").cast("int"))


def publish_time(spark: SparkSession, root: str) -> DataFrame:
    """Header stamp of every distinct message with a header, and the stamp as fractional seconds."""
    env = _distinct_envelopes(spark, root, "header").where(F.col("header").isNotNull())
    return env.select("bag_file_name", "msg_index", "topic",
                      F.col("header.stamp.secs").cast("bigint").alias("ros_seconds"),
                      F.col("header.stamp.nsecs").cast("bigint").alias("ros_nanoseconds"),
                      publish_seconds("header.stamp.secs", "header.stamp.nsecs").alias("ros_publish_time"))


def gps_time(spark: SparkSession, root: str) -> DataFrame:
    """Receiver time (``GPSSecs + GPSMicroSecs / 1e6``) of every distinct GGA and GST message."""
    frames = []
    for kind in ("gga", "gst"):
        specs = specs_of_kind(kind)
        bm = read_table(spark, root, "bag_messages").where(F.col("topic").isin([s.topic for s in specs]))
        rows = bm.select("bag_file_name", "msg_index", "topic",
                         F.col(f"{kind}.GPSSecs").cast("double").alias("gpssecs"),
                         F.col(f"{kind}.GPSMicroSecs").cast("double").alias("gpsmicrosecs"))
        frames.append(distinct_messages(rows, *rows.columns))
    both = frames[0].unionByName(frames[1])
    return both.withColumn("gpstime", gps_seconds("gpssecs", "gpsmicrosecs"))


def record_time(spark: SparkSession, root: str) -> DataFrame:
    """Record time of every distinct message as fractional seconds and as the exact ``Time`` decimal."""
    env = _distinct_envelopes(spark, root, "record_time_ns")
    return env.select("bag_file_name", "msg_index", "topic", "record_time_ns",
                      record_time_seconds("record_time_ns").alias("ros_record_time"),
                      flatten.record_time_text().alias("Time"))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

def _dedup_sql(table: str, cols: str, where: str = "TRUE") -> str:
    return f"""SELECT {cols} FROM {table} WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1"""


def _both_sql(cols: str, where: str = "TRUE") -> str:
    return f"({_dedup_sql('bag_messages', cols, where)}) UNION ALL ({_dedup_sql('payload_messages', cols, where)})"


def _kind_topics_sql(kind: str) -> str:
    return ", ".join(f"'{s.topic}'" for s in specs_of_kind(kind))


def _projected_sql(kind: str, rename: bool) -> str:
    spec = specs_of_kind(kind)[0]
    names = {f.source: f.column for f in spec.fields}
    if spec.station:
        names["BaseStationID"] = "base_station_name"
    picked = ",\n  ".join(
        f"CASE WHEN list_contains(field_names, '{n}') THEN struct_extract({spec.struct}, '{n}') END AS "
        f"{names[n] if rename else n}" for n in recorded_fields(kind))
    cols = f"""bag_file_name, msg_index, topic,
  struct_extract(struct_extract(header, 'stamp'), 'secs') AS secs,
  struct_extract(struct_extract(header, 'stamp'), 'nsecs') AS nsecs,
  {picked}"""
    return _dedup_sql("bag_messages", cols, f"topic IN ({_kind_topics_sql(kind)})")


def _aligned_sql(kind: str) -> str:
    antenna = "antenna, " if specs_of_kind(kind)[0].antenna else ""
    return f"""SELECT msg_index, {antenna}{", ".join(c for c in specs_of_kind(kind)[0].stored_columns if c != "id")}
FROM ({conformed_sql(kind)}) t"""


def _every_kind_sql(sql: Callable[[str], str]) -> str:
    rows = "\nUNION ALL BY NAME\n".join(f"SELECT *, '{k}' AS kind FROM ({sql(k)}) of_kind" for k in KINDS)
    return f"SELECT * EXCLUDE (kind), kind FROM ({rows}) every_kind"


# Projected fields of every kind by recorded name, NULL where the message did not record the field.
PROJECTED_FIELDS_SQL = _every_kind_sql(lambda k: _projected_sql(k, rename=False))

# The same fields under their table column names.
RENAMED_FIELDS_SQL = _every_kind_sql(lambda k: _projected_sql(k, rename=True))

# Conformed rows of every kind with their stored table's columns.
ALIGNED_ROWS_SQL = _every_kind_sql(_aligned_sql)

# Every distinct message with its recording id.
TAGGED_MESSAGES_SQL = f"""SELECT e.bag_file_name, e.msg_index, e.topic, r.bag_files_id
FROM ({_both_sql("bag_file_name, msg_index, topic")}) e LEFT JOIN ({RECORDINGS_SQL}) r USING (bag_file_name)"""

# Header stamps as fractional seconds.
PUBLISH_TIMES_SQL = f"""SELECT bag_file_name, msg_index, topic,
  CAST(struct_extract(struct_extract(header, 'stamp'), 'secs') AS BIGINT) AS ros_seconds,
  CAST(struct_extract(struct_extract(header, 'stamp'), 'nsecs') AS BIGINT) AS ros_nanoseconds,
  CAST(struct_extract(struct_extract(header, 'stamp'), 'secs') AS DOUBLE)
    + CAST(struct_extract(struct_extract(header, 'stamp'), 'nsecs') AS DOUBLE) / CAST(1e9 AS DOUBLE) AS ros_publish_time
FROM ({_both_sql("bag_file_name, msg_index, topic, header", "header IS NOT NULL")}) e"""

# Receiver times of GGA and GST fixes.
GPS_TIMES_SQL = " UNION ALL ".join(
    f"""SELECT bag_file_name, msg_index, topic, gpssecs, gpsmicrosecs,
  gpssecs + gpsmicrosecs / CAST(1e6 AS DOUBLE) AS gpstime FROM ({_dedup_sql(
        'bag_messages',
        f"bag_file_name, msg_index, topic, CAST(struct_extract({k}, 'GPSSecs') AS DOUBLE) AS gpssecs, "
        f"CAST(struct_extract({k}, 'GPSMicroSecs') AS DOUBLE) AS gpsmicrosecs",
        f"topic IN ({_kind_topics_sql(k)})")}) {k}""" for k in ("gga", "gst"))

# Record times as double seconds and as exact nine-decimal text.
RECORD_TIMES_SQL = f"""SELECT bag_file_name, msg_index, topic, record_time_ns,
  CAST(record_time_ns AS DOUBLE) / CAST(1e9 AS DOUBLE) AS ros_record_time,
  CAST(CAST(record_time_ns // 1000000000 AS VARCHAR) || '.' || lpad(CAST(record_time_ns % 1000000000 AS VARCHAR), 9, '0')
    AS DECIMAL(19,9)) AS "Time"
FROM ({_both_sql("bag_file_name, msg_index, topic, record_time_ns")}) e"""
