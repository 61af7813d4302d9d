"""Conformed-table jobs over a root folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables and returns a DataFrame.  Recording ids are ``bag_files_id``: the
1-based rank of the recording name among all recordings of both message
tables, ascending byte order; station ids rank the distinct station names of
all GGA fixes the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import conform as C
from sensorlake.operators.keys import (
    assign_row_ids as number_rows,
    gga_station_names,
    recordings_dimension,
    stations_dimension,
)
from sensorlake.session import new_work_dir
from sensorlake.sinks.tables import append_partitioned
from sensorlake.sources.tables import read_table, recording_names
from sensorlake.specs import CustomTopicSpec, specs_of_kind

# The recording the original export query fetches by default.
DEFAULT_RECORDING = "mapping_van_2024-05-14-08-30-07_0.bag"


def frozen(df: DataFrame) -> DataFrame:
    """Materialize a small frame (a dimension) once in the shared checkpoint folder, cutting its lineage.

    Jobs that write several tables join the same dimensions in every write;
    without this each write would rescan the message tables to rebuild them.
    """
    return df.checkpoint(eager=True)


def recordings(spark: SparkSession, root: str) -> DataFrame:
    """The recordings dimension ``(bag_file_name, bag_files_id)`` of both message tables."""
    return recordings_dimension(recording_names(spark, root))


def stations(spark: SparkSession, root: str) -> DataFrame:
    """The station dimension ``(base_station_name, base_station_messages_id)`` of all GGA fixes."""
    return stations_dimension(gga_station_names(read_table(spark, root, "bag_messages")))


def conformed(spark: SparkSession, root: str, kind: str) -> DataFrame:
    msgs = read_table(spark, root, "bag_messages")
    st = stations(spark, root) if kind == "gga" else None
    return C.conform_kind(msgs, kind, recordings(spark, root), st)


def conform_gps_gga(spark: SparkSession, root: str) -> DataFrame:
    """GGA fixes of the three antennas with receiver time and station key."""
    return conformed(spark, root, "gga")


def conform_gps_gst(spark: SparkSession, root: str) -> DataFrame:
    """GST error statistics of the three antennas with receiver time."""
    return conformed(spark, root, "gst")


def conform_gps_vtg(spark: SparkSession, root: str) -> DataFrame:
    """VTG track and ground speed of the three antennas."""
    return conformed(spark, root, "vtg")


def conform_encoder(spark: SparkSession, root: str) -> DataFrame:
    """Wheel-encoder messages conformed to the encoder table."""
    return conformed(spark, root, "encoder")


def conform_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Trigger-box messages conformed to the trigger table."""
    return conformed(spark, root, "trigger")


def conform_laser_scan(spark: SparkSession, root: str) -> DataFrame:
    """2D laser scans with full range and intensity arrays."""
    return conformed(spark, root, "scan")


# A user spec for the unregistered log topic: its text rendering as one column.
ROSOUT_SPEC = CustomTopicSpec(topic="/rosout", table="rosout", columns=(("rosout_text", "raw_text"),))


def conform_custom_topic(spark: SparkSession, root: str, spec: CustomTopicSpec = ROSOUT_SPEC) -> DataFrame:
    """Conform an unregistered topic from a user-supplied column spec."""
    return C.conform_custom(read_table(spark, root, "bag_messages"), spec, recordings(spark, root))


def union_antennas(spark: SparkSession, root: str) -> DataFrame:
    """The three per-antenna GGA tables as one table with a position column."""
    gga = conform_gps_gga(spark, root)
    cols = [c if c != "antenna" else F.col("antenna").alias("gps_gga_postion") for c in gga.columns]
    return gga.select(*cols)


def split_antennas(single: DataFrame) -> dict[str, DataFrame]:
    """Back from the single-table layout: one frame per antenna, position column dropped."""
    out = {}
    for s in specs_of_kind("gga"):
        out[s.table] = single.where(F.col("gps_gga_postion") == s.antenna).drop("gps_gga_postion")
    return out


def lookup_recording_id(recs: DataFrame, name: str) -> int | None:
    """The id of a recording name, or None; the dimension is never changed."""
    row = recs.where(F.col("bag_file_name") == F.lit(name)).agg(F.min("bag_files_id")).first()
    return None if row is None else row[0]


def recording_front_fixes(spark: SparkSession, root: str, recording: str = DEFAULT_RECORDING) -> DataFrame:
    """All front-antenna GPS fixes of one recording, keys resolved.

    The recording and topic filter is applied to the message scan itself, so
    Parquet skips the row groups of other recordings and only this
    recording's front fixes are decoded and deduplicated.  The recording id
    comes from the dimension by join (never inserted: a name with no messages
    yields no rows); station ids come from the station dimension of all fixes,
    a one-column distinct.  On a warehouse loaded by ``ingest_bags`` the same
    rows are one partition of the stored front GGA table (``read_where``).
    """
    front_topic = next(s.topic for s in specs_of_kind("gga") if s.antenna == "front")
    mine = read_table(spark, root, "bag_messages").where(
        (F.col("bag_file_name") == F.lit(recording)) & (F.col("topic") == F.lit(front_topic)))
    gga = C.conform_kind(mine, "gga", recordings(spark, root), stations(spark, root))
    front = gga.drop("antenna", "bag_file_name")
    return front.select("msg_index", "bag_files_id", *[c for c in front.columns
                                                        if c not in ("msg_index", "bag_files_id")])


def read_table_where(spark: SparkSession, root: str, recording: str = DEFAULT_RECORDING) -> DataFrame:
    """All columns of one recording's rows of the encoder table.

    The recording's id is looked up first; its name then filters the message scan, so
    the messages of other recordings are skipped.  On a loaded warehouse the same rows are one partition (``read_where``).
    """
    recs = recordings(spark, root).where(F.col("bag_file_name") == F.lit(recording))
    mine = read_table(spark, root, "bag_messages").where(F.col("bag_file_name") == F.lit(recording))
    return C.conform_kind(mine, "encoder", recs)


# Recording names looked up by the lookup job: an existing one, a case variant and an unknown one.
LOOKUP_VALUES = ("mapping_van_2024-05-14-08-30-07_0.bag", "MAPPING_VAN_2024-05-14-08-30-07_0.bag",
                 "mapping_van_2099-01-01-00-00-00_0.bag")


def lookup_attribute(spark: SparkSession, root: str, values=LOOKUP_VALUES) -> DataFrame:
    """The first recording id whose name equals each value exactly; NULL when absent."""
    wanted = spark.createDataFrame([(v,) for v in values], "value string")
    recs = recordings(spark, root)
    found = (wanted.join(recs, wanted["value"] == recs["bag_file_name"], "left")
             .groupBy("value").agg(F.min("bag_files_id").cast("int").alias("id")))
    return found


def assign_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids 1..N for rows inserted into an empty encoder table, by recording then message."""
    enc = conform_encoder(spark, root).select("bag_file_name", "msg_index", "bag_files_id")
    ids = number_rows(enc, "bag_files_id", "msg_index", start=0)
    return ids.select("bag_file_name", "msg_index", "bag_files_id", "id")


def append_table(spark: SparkSession, root: str) -> DataFrame:
    """Append the front GGA batch twice to a table partitioned by recording; count rows read back."""
    gga = conform_gps_gga(spark, root)
    front = gga.where(F.col("antenna") == "front").drop("antenna", "bag_file_name", "msg_index")
    spec = specs_of_kind("gga")[0]
    front = front.select(*[c for c in spec.stored_columns if c != "id"])
    path = new_work_dir(spark, "append")
    append_partitioned(front, path)
    append_partitioned(front, path)
    stored = spark.read.parquet(path)
    return stored.groupBy("bag_files_id").agg(F.count(F.lit(1)).alias("row_count"))


# ---- reference SQL (DuckDB, over views named after the input tables) -----------------------

_DUCK_TYPES = {"double": "DOUBLE", "float": "FLOAT", "int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR",
               "array<float>": "FLOAT[]"}

# Recordings ranked by name over both message tables.
RECORDINGS_SQL = """SELECT bag_file_name, CAST(row_number() OVER (ORDER BY bag_file_name) AS INTEGER) AS bag_files_id
FROM (SELECT bag_file_name FROM bag_messages UNION SELECT bag_file_name FROM payload_messages) n"""

# Station names of all GGA fixes ranked by name.
STATIONS_SQL = """SELECT name, CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS id FROM (
  SELECT DISTINCT trim(struct_extract(gga, 'BaseStationID'), '"') AS name FROM bag_messages
  WHERE topic IN ('/GPS_SparkFun_Front_GGA', '/GPS_SparkFun_RearLeft_GGA', '/GPS_SparkFun_RearRight_GGA')
    AND struct_extract(gga, 'BaseStationID') IS NOT NULL) s"""

TIME_COLUMNS_SQL = """CAST(struct_extract(struct_extract(m.header, 'stamp'), 'secs') AS BIGINT) AS ros_seconds,
  CAST(struct_extract(struct_extract(m.header, 'stamp'), 'nsecs') AS BIGINT) AS ros_nanoseconds,
  CAST(struct_extract(struct_extract(m.header, 'stamp'), 'secs') AS DOUBLE)
    + CAST(struct_extract(struct_extract(m.header, 'stamp'), 'nsecs') AS DOUBLE) / CAST(1e9 AS DOUBLE) AS ros_publish_time,
  CAST(m.record_time_ns AS DOUBLE) / CAST(1e9 AS DOUBLE) AS ros_record_time"""


def conformed_sql(kind: str, keep_station: bool = False) -> str:
    """DuckDB SQL giving the conformed rows of one message kind (optionally with the station name)."""
    specs = specs_of_kind(kind)
    spec = specs[0]
    topics = ", ".join(f"'{s.topic}'" for s in specs)
    cols = []
    if spec.antenna is not None:
        cases = " ".join(f"WHEN '{s.topic}' THEN '{s.antenna}'" for s in specs)
        cols.append(f"CASE m.topic {cases} END AS antenna")
    if spec.station:
        cols.append("st.id AS base_station_messages_id")
        if keep_station:
            cols.append("trim(struct_extract(m.gga, 'BaseStationID'), '\"') AS base_station_name")
    for f in spec.fields:
        cols.append(f"CAST(struct_extract(m.{spec.struct}, '{f.source}') AS {_DUCK_TYPES[f.dtype]}) AS {f.column}")
        if spec.gps_time and f.column == "gpsmicrosecs":
            cols.append(f"CAST(struct_extract(m.{spec.struct}, 'GPSSecs') AS DOUBLE) + "
                        f"CAST(struct_extract(m.{spec.struct}, 'GPSMicroSecs') AS DOUBLE) / CAST(1e6 AS DOUBLE) AS gpstime")
    station_join = ""
    if spec.station:
        station_join = (f"LEFT JOIN ({STATIONS_SQL}) st ON st.name = trim(struct_extract(m.gga, 'BaseStationID'), '\"')")
    body = ",\n  ".join(cols)
    return f"""WITH m AS (SELECT * FROM bag_messages WHERE topic IN ({topics})
  QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1)
SELECT m.bag_file_name, m.msg_index, rec.bag_files_id,
  {body},
  {TIME_COLUMNS_SQL}
FROM m JOIN ({RECORDINGS_SQL}) rec USING (bag_file_name)
{station_join}"""


CONFORMED_GGA_SQL = conformed_sql("gga")
CONFORMED_GST_SQL = conformed_sql("gst")
CONFORMED_VTG_SQL = conformed_sql("vtg")
CONFORMED_ENCODER_SQL = conformed_sql("encoder")
CONFORMED_TRIGGER_SQL = conformed_sql("trigger")
CONFORMED_SCAN_SQL = conformed_sql("scan")

# The log topic conformed by the custom spec: its text as one column.
CONFORMED_ROSOUT_SQL = f"""WITH m AS (SELECT * FROM bag_messages WHERE topic = '/rosout'
  QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1)
SELECT m.bag_file_name, m.msg_index, rec.bag_files_id, m.raw_text AS rosout_text,
  {TIME_COLUMNS_SQL}
FROM m JOIN ({RECORDINGS_SQL}) rec USING (bag_file_name)"""

# The single GGA table: the antenna becomes the position column.
SINGLE_GGA_TABLE_SQL = f"""SELECT * RENAME (antenna AS gps_gga_postion) FROM ({CONFORMED_GGA_SQL}) g"""

# Front fixes of the default recording.
FRONT_FIXES_SQL = f"""SELECT * EXCLUDE (bag_file_name, antenna) FROM ({CONFORMED_GGA_SQL}) g
WHERE antenna = 'front' AND bag_file_name = '{DEFAULT_RECORDING}'"""

# Encoder rows of the default recording.
ENCODER_OF_RECORDING_SQL = f"""SELECT * FROM ({CONFORMED_ENCODER_SQL}) e WHERE bag_file_name = '{DEFAULT_RECORDING}'"""

# Recording ids of three looked-up names (exact match).
RECORDING_ID_LOOKUP_SQL = f"""SELECT v.value, rec.bag_files_id AS id FROM (VALUES
  ('{LOOKUP_VALUES[0]}'), ('{LOOKUP_VALUES[1]}'), ('{LOOKUP_VALUES[2]}')) v(value)
LEFT JOIN ({RECORDINGS_SQL}) rec ON rec.bag_file_name = v.value"""

# Encoder row ids by recording then message.
ENCODER_ROW_IDS_SQL = f"""SELECT bag_file_name, msg_index, bag_files_id,
  CAST(row_number() OVER (ORDER BY bag_files_id, msg_index) AS BIGINT) AS id
FROM ({CONFORMED_ENCODER_SQL}) e"""

# Front GGA rows per recording after appending the batch twice.
FRONT_GGA_TWICE_SQL = f"""SELECT bag_files_id, 2 * count(*) AS row_count FROM ({CONFORMED_GGA_SQL}) g
WHERE antenna = 'front' GROUP BY bag_files_id"""
