"""Dimension jobs: station and recording keys, first-seen numbering, names and paths.

Stored dimensions live in Parquet folders below a work folder; new names are
appended and the dimension is read back before it is joined, so ids never
change once written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import arrays, geo, names, times
from sensorlake.operators.keys import (
    encode_first_seen as number_first_seen,
    first_seen,
    gga_station_names,
    new_keys,
    rank_distinct,
    recordings_dimension,
)
from sensorlake.session import new_work_dir
from sensorlake.sources.manifest import classify_bags as classify, input_manifest as manifest
from sensorlake.sources.tables import distinct_messages, read_table, recording_names
from sensorlake.specs import specs_of_kind

GGA_TOPICS = [s.topic for s in specs_of_kind("gga")]

# Load time stamped on rows inserted without an audit time.
DEFAULT_LOAD_TIME = dt.datetime(2024, 6, 1, 0, 0, 0)


def seed_station_dimension(base_stations: DataFrame) -> DataFrame:
    """The station dimension seeded from the catalog's canonical names, ids by byte order."""
    return rank_distinct(base_stations.select("base_station_name").distinct(), "base_station_name", "id")


def get_or_create(spark: SparkSession, stored_path: str, station_rows: DataFrame) -> DataFrame:
    """Append unseen station names to the stored dimension; return it read back with ``is_new``.

    New names get ids from the stored maximum upward in order of first
    appearance; existing names keep their ids.  Running again adds nothing.
    """
    stored = spark.read.parquet(stored_path)
    top = stored.agg(F.max("id")).first()[0] or 0
    candidates = first_seen(station_rows)
    fresh = new_keys(stored, candidates, "base_station_name", "id", F.col("first_record_time_ns"),
                     F.col("first_bag_file_name"), F.col("first_msg_index"))
    fresh.select("base_station_name", "id").write.mode("append").parquet(stored_path)
    back = spark.read.parquet(stored_path)
    return back.select("base_station_name", F.col("id").cast("int").alias("id"),
                       (F.col("id") > F.lit(top)).alias("is_new"))


def _station_dimension_after_ingest(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "base_station_messages")
    seed_station_dimension(read_table(spark, root, "base_stations")).write.parquet(path)
    return get_or_create(spark, path, gga_station_names(read_table(spark, root, "bag_messages")))


def get_or_create_keys(spark: SparkSession, root: str) -> DataFrame:
    """Station ids after adding every station name seen in GGA fixes to the stored dimension."""
    return _station_dimension_after_ingest(spark, root)


def resolve_base_station(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct GGA fix with its station's dimension id (NULL when it names no station)."""
    dim = _station_dimension_after_ingest(spark, root).select("base_station_name", "id")
    bm = read_table(spark, root, "bag_messages").where(F.col("topic").isin(GGA_TOPICS))
    fixes = distinct_messages(bm.select("bag_file_name", "msg_index", "topic",
                                        names.strip_quotes("gga.BaseStationID").alias("base_station_name")),
                              "topic", "base_station_name")
    joined = fixes.join(dim, "base_station_name", "left")
    return joined.select("bag_file_name", "msg_index", "topic", F.col("id").alias("base_station_messages_id"))


def apply_defaults(rows: DataFrame, defaults: dict) -> DataFrame:
    """Add each column of ``defaults`` that ``rows`` lacks with its default value; supplied values stay."""
    out = rows
    for col, value in defaults.items():
        if col not in out.columns:
            out = out.withColumn(col, value)
    return out


def station_defaults(load_time: dt.datetime = DEFAULT_LOAD_TIME) -> dict:
    """Defaults of the station dimension: no message text, the audit time is the load time."""
    return {"base_station_message": F.lit(None).cast("string"),
            "base_station_message_timestamp": F.lit(load_time).cast("timestamp_ntz")}


def apply_defaults_to_new_stations(spark: SparkSession, root: str) -> DataFrame:
    """New station names inserted with only their name, omitted columns filled by defaults."""
    dim = _station_dimension_after_ingest(spark, root)
    inserted = dim.where("is_new").select("base_station_name")
    return apply_defaults(inserted, station_defaults())


def encode_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Station names numbered 1, 2, 3 by first appearance, with no stored dimension."""
    return number_first_seen(gga_station_names(read_table(spark, root, "bag_messages")))


def insert_returning(spark: SparkSession, root: str) -> DataFrame:
    """Insert manifest recordings the stored recordings dimension lacks; return them with new ids."""
    path = new_work_dir(spark, "bag_files")
    recordings_dimension(recording_names(spark, root)).write.parquet(path)
    stored = spark.read.parquet(path)
    batch = manifest(read_table(spark, root, "bag_listing")).select(F.col("file_name").alias("bag_file_name"))
    fresh = new_keys(stored, batch.distinct(), "bag_file_name", "bag_files_id")
    fresh.write.mode("append").parquet(path)
    return fresh.select("bag_file_name", F.col("bag_files_id").alias("id"))


def number_bags(spark: SparkSession, root: str) -> DataFrame:
    """Listed recordings numbered from 1: camera recordings first, then by name, then path."""
    listed = classify(manifest(read_table(spark, root, "bag_listing")))
    ranked = rank_distinct(listed, "path", "bag_number",
                           F.when(F.col("kind") == "camera", 0).otherwise(1), F.col("file_name"), F.col("path"))
    return ranked.select("path", "file_name", "kind", "bag_number")


def classify_bags(spark: SparkSession, root: str) -> DataFrame:
    """Each listed recording file as camera or sensor by name length."""
    return classify(read_table(spark, root, "bag_listing"))


def input_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Recording files directly inside the share's day folders."""
    return manifest(read_table(spark, root, "bag_listing"))


def strip_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw station names of GGA fixes beside their unquoted form."""
    bm = read_table(spark, root, "bag_messages").where(F.col("topic").isin(GGA_TOPICS))
    raw = bm.select(F.col("gga.BaseStationID").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", names.strip_quotes("raw").alias("stripped"))


def topic_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Stem and topic name of every per-topic CSV file path."""
    files = read_table(spark, root, "topic_csv_files").select("path")
    stem, topic = names.topic_from_path("path")
    return files.select("path", stem.alias("stem"), topic.alias("topic"))


def export_path(spark: SparkSession, root: str) -> DataFrame:
    """Export file path of every recording and topic."""
    bm = read_table(spark, root, "bag_messages").select("bag_file_name", "topic")
    pm = read_table(spark, root, "payload_messages").select("bag_file_name", "topic")
    pairs = bm.unionByName(pm).distinct()
    return pairs.select("bag_file_name", "topic", names.export_path("bag_file_name", "topic").alias("path"))


def stamp_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """A zone-less calendar timestamp beside each message's header stamp."""
    bm = read_table(spark, root, "bag_messages").where(F.col("header").isNotNull())
    msgs = distinct_messages(bm.select("bag_file_name", "msg_index",
                                       F.col("header.stamp.secs").alias("ros_seconds"),
                                       F.col("header.stamp.nsecs").alias("ros_nanoseconds")),
                             "ros_seconds", "ros_nanoseconds")
    return msgs.withColumn("ros_timestamp", times.stamp_to_timestamp_ntz("ros_seconds", "ros_nanoseconds"))


def geo_point(spark: SparkSession, root: str) -> DataFrame:
    """A WGS 84 point (struct and WKT) for each GGA fix with a valid position."""
    bm = read_table(spark, root, "bag_messages").where(F.col("topic").isin(GGA_TOPICS))
    fixes = distinct_messages(bm.select("bag_file_name", "msg_index", F.col("gga.Longitude").alias("_lon"),
                                        F.col("gga.Latitude").alias("_lat")), "_lon", "_lat")
    with_point = fixes.select("bag_file_name", "msg_index", geo.geo_point("_lon", "_lat").alias("point"))
    return with_point.withColumn("wkt", geo.point_wkt("point"))


def scan_array_text(spark: SparkSession, root: str) -> DataFrame:
    """Scan arrays as bracketed text, with counts and a check that the text parses back equal."""
    bm = read_table(spark, root, "bag_messages").where(
        (F.col("topic") == "/sick_lms_5xx/scan") & F.col("scan.ranges").isNotNull())
    scans = distinct_messages(bm.select("bag_file_name", "msg_index", F.col("scan.ranges").alias("r"),
                                        F.col("scan.intensities").alias("i")), "r", "i")
    rt, it = arrays.array_to_text("r"), arrays.array_to_text("i")
    out = scans.select("bag_file_name", "msg_index", "r", "i", rt.alias("ranges_text"), it.alias("intensities_text"))
    ok = (arrays.same_floats(arrays.text_to_float_array("ranges_text"), F.col("r"))
          & arrays.same_floats(arrays.text_to_float_array("intensities_text"), F.col("i")))
    return out.select("bag_file_name", "msg_index", "ranges_text", "intensities_text",
                      F.size("r").cast("int").alias("n_ranges"),
                      F.when(F.col("i").isNotNull(), F.size("i")).cast("int").alias("n_intensities"),
                      ok.alias("roundtrip_ok"))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

_GGA_LIST = ", ".join(f"'{t}'" for t in GGA_TOPICS)

_GGA_STATION_ROWS_SQL = f"""SELECT bag_file_name, msg_index, record_time_ns,
  trim(struct_extract(gga, 'BaseStationID'), '"') AS name FROM bag_messages
WHERE topic IN ({_GGA_LIST}) AND struct_extract(gga, 'BaseStationID') IS NOT NULL"""

_FIRST_SEEN_SQL = f"""SELECT name, min({{'t': record_time_ns, 'b': bag_file_name, 'i': msg_index}}) AS f
FROM ({_GGA_STATION_ROWS_SQL}) g GROUP BY name"""

FIRST_SEEN_STATION_IDS_SQL = f"""SELECT name AS base_station_name,
  CAST(row_number() OVER (ORDER BY f.t, f.b, f.i) AS INTEGER) AS id, f.b AS first_bag_file_name,
  f.i AS first_msg_index FROM ({_FIRST_SEEN_SQL}) s"""

STRIPPED_STATION_NAMES_SQL = f"""SELECT DISTINCT struct_extract(gga, 'BaseStationID') AS raw,
  trim(struct_extract(gga, 'BaseStationID'), '"') AS stripped FROM bag_messages
WHERE topic IN ({_GGA_LIST}) AND struct_extract(gga, 'BaseStationID') IS NOT NULL"""

CSV_PATH_TOPICS_SQL = r"""SELECT path, regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.csv$', '') AS stem,
  replace(regexp_replace(regexp_extract(path, '([^/]*)$', 1), '\.csv$', ''), '_slash_', '/') AS topic
FROM topic_csv_files"""

EXPORT_PATHS_SQL = r"""SELECT bag_file_name, topic,
  regexp_replace(bag_file_name, '\.bag$', '') || '/' || replace(topic, '/', '_slash_')
  || CASE WHEN length(bag_file_name) > 37 AND contains(topic, '/image') THEN '.txt' ELSE '.csv' END AS path
FROM (SELECT bag_file_name, topic FROM bag_messages UNION SELECT bag_file_name, topic FROM payload_messages) p"""

_RECORDING_FILES = "suffix(file_name, '.bag') AND length(file_name) > 4"

LISTED_BAG_KINDS_SQL = f"""SELECT path, file_name, CAST(length(file_name) AS INTEGER) AS name_length,
  CASE WHEN length(file_name) > 37 THEN 'camera' ELSE 'sensor' END AS kind
FROM bag_listing WHERE {_RECORDING_FILES}"""

MANIFEST_SQL = f"""SELECT path, file_name, size_bytes, modification_time FROM bag_listing
WHERE regexp_matches(path, '^/mnt/van_share/[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}/[^/]+$') AND {_RECORDING_FILES}"""

BAG_NUMBERS_SQL = f"""SELECT path, file_name, kind, CAST(row_number() OVER (
  ORDER BY CASE WHEN kind = 'camera' THEN 0 ELSE 1 END, file_name, path) AS INTEGER) AS bag_number
FROM (SELECT path, file_name, CASE WHEN length(file_name) > 37 THEN 'camera' ELSE 'sensor' END AS kind
  FROM ({MANIFEST_SQL}) m) k"""

HEADER_TIMESTAMPS_SQL = """SELECT bag_file_name, msg_index, s.secs AS ros_seconds, s.nsecs AS ros_nanoseconds,
  make_timestamp(s.secs * 1000000 + CAST(floor(s.nsecs / 1000) AS BIGINT)) AS ros_timestamp
FROM (SELECT bag_file_name, msg_index, struct_extract(header, 'stamp') AS s FROM bag_messages
  WHERE header IS NOT NULL QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1) m"""

_SEEDED_STATIONS_SQL = """SELECT base_station_name, CAST(row_number() OVER (ORDER BY base_station_name) AS INTEGER) AS id
FROM (SELECT DISTINCT base_station_name FROM base_stations) b"""

STATION_KEYS_SQL = f"""WITH seed AS ({_SEEDED_STATIONS_SQL}),
fresh AS (SELECT f.name AS base_station_name,
  CAST((SELECT max(id) FROM seed) + row_number() OVER (ORDER BY f.f.t, f.f.b, f.f.i) AS INTEGER) AS id
  FROM ({_FIRST_SEEN_SQL}) f WHERE f.name NOT IN (SELECT base_station_name FROM seed))
SELECT base_station_name, id, false AS is_new FROM seed
UNION ALL SELECT base_station_name, id, true AS is_new FROM fresh"""

STATION_IDS_OF_FIXES_SQL = f"""SELECT m.bag_file_name, m.msg_index, m.topic, k.id AS base_station_messages_id
FROM (SELECT * FROM bag_messages WHERE topic IN ({_GGA_LIST})
  QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1) m
LEFT JOIN ({STATION_KEYS_SQL}) k ON k.base_station_name = trim(struct_extract(m.gga, 'BaseStationID'), '"')"""

NEW_STATION_DEFAULTS_SQL = f"""SELECT base_station_name, CAST(NULL AS VARCHAR) AS base_station_message,
  TIMESTAMP '{DEFAULT_LOAD_TIME:%Y-%m-%d %H:%M:%S}' AS base_station_message_timestamp
FROM ({STATION_KEYS_SQL}) k WHERE is_new"""

INSERTED_RECORDINGS_SQL = f"""WITH rec AS (SELECT bag_file_name, row_number() OVER (ORDER BY bag_file_name) AS id
  FROM (SELECT bag_file_name FROM bag_messages UNION SELECT bag_file_name FROM payload_messages) n)
SELECT file_name AS bag_file_name,
  CAST((SELECT max(id) FROM rec) + row_number() OVER (ORDER BY file_name) AS INTEGER) AS id
FROM (SELECT DISTINCT file_name FROM ({MANIFEST_SQL}) m WHERE file_name NOT IN (SELECT bag_file_name FROM rec)) f"""
