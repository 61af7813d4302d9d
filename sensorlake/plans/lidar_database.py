"""The stand-alone LiDAR database: located 2D scans and 3D packets with the trips, recordings and sensors they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.times import ns_to_timestamp
from sensorlake.operators.joins import as_of_interval, validity_intervals
from sensorlake.operators.keys import assign_row_ids, rank_distinct
from sensorlake.plans.catalog import LATEST_FIX_PER_SCAN_SQL, SCAN_TOPIC, SENSOR_CONTEXT_SQL, attach_pose, trip_recordings
from sensorlake.plans.jobs import table_exists
from sensorlake.session import new_work_dir
from sensorlake.sinks.tables import append_partitioned, staged
from sensorlake.sources.tables import distinct_messages, read_table

PACKET_TOPIC = "/velodyne_packets"
SETTINGS = ["angle_min", "angle_max", "angle_increment", "time_increment", "range_min", "range_max"]
_MESSAGE = ["table_name", "bag_file_name", "msg_index"]


def _lidar_messages(spark: SparkSession, root: str) -> DataFrame:
    """Scans and packets without their arrays and bytes, one row per message."""
    stamp = ["record_time_ns", "topic", F.col("header.seq").alias("seq"), F.col("header.stamp.secs").alias("seconds"), F.col("header.stamp.nsecs").alias("nanoseconds")]
    scans = read_table(spark, root, "bag_messages").where(F.col("topic") == SCAN_TOPIC).select(
        F.lit("lidar2d").alias("table_name"), "bag_file_name", "msg_index", *stamp, *[F.col(f"scan.{c}").alias(c) for c in SETTINGS])
    packets = read_table(spark, root, "payload_messages").where(F.col("topic") == PACKET_TOPIC).select(
        F.lit("lidar3d").alias("table_name"), "bag_file_name", "msg_index", *stamp, F.sha2("data", 256).alias("hash_tag"), F.octet_length("data").alias("file_size"))
    return distinct_messages(scans, *scans.columns).unionByName(distinct_messages(packets, *packets.columns), allowMissingColumns=True)


def checked_messages(spark: SparkSession, root: str) -> DataFrame:
    """LiDAR messages with sensor, trip and position, and in ``reason`` why one is rejected (NULL for sound ones)."""
    units = read_table(spark, root, "equipment").where(F.col("topic").isNotNull()).select(
        "topic", F.col("valid_from").cast("timestamp").alias("valid_from"), "sensor_id")
    messages = as_of_interval(_lidar_messages(spark, root).withColumn("_at", ns_to_timestamp("record_time_ns")),
                              validity_intervals(units, "topic", "valid_from", "sensor_id"), "topic", "_at", "valid_from", "sensor_id")
    trip = trip_recordings(read_table(spark, root, "trips")).groupBy("bag_file_name").agg(F.min("trip_id").alias("trip_id"))
    poses = attach_pose(spark, root).where(F.col("fix_msg_index").isNotNull()).drop("fix_msg_index").withColumns(
        {"table_name": F.lit("lidar2d"), "located": F.lit(True)})
    is_scan, stamped = F.col("table_name") == "lidar2d", F.col("seconds").isNotNull() & F.col("nanoseconds").isNotNull()
    reason = (F.when(F.col("sensor_id").isNull(), "no sensor").when(F.col("trip_id").isNull(), "no trip")
              .when(~is_scan & ~(stamped & F.col("seq").isNotNull() & F.col("hash_tag").isNotNull()), "missing value"))
    found = messages.drop("_at").join(trip, "bag_file_name", "left").withColumn("reason", reason)
    # Only sound scans with a stamp can repeat one another; they alone are compared.
    compared = F.col("reason").isNull() & is_scan & stamped
    first = found.where(compared).groupBy("sensor_id", "seconds", "nanoseconds").agg(
        F.min(F.struct("record_time_ns", "bag_file_name", "msg_index")).alias("_first"))
    kept = first.select(F.lit("lidar2d").alias("table_name"), "_first.bag_file_name", "_first.msg_index", F.lit(True).alias("_kept"))
    found = found.join(kept, _MESSAGE, "left").withColumn("reason", F.when(compared & F.col("_kept").isNull(), "repeated scan").otherwise(F.col("reason")))
    return found.drop("_kept").join(poses, _MESSAGE, "left")


def _add_new(spark: SparkSession, path: str, rows: DataFrame, key: list[str], per_recording: bool = False) -> DataFrame:
    """Append the rows whose ``key`` the table at ``path`` lacks, with ids behind the stored ones; returns the whole table."""
    top = 0
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        held = stored.select([F.col(c).alias(f"_{c}") for c in key])
        same = F.lit(True)
        for c in key:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        rows, top = rows.join(held, same, "left_anti"), stored.agg(F.max("id")).first()[0] or 0
    if per_recording:
        append_partitioned(assign_row_ids(rows, start=top), path)
    else:
        rank_distinct(rows, key[0], "_rank", *key).withColumn("id", F.col("_rank") + F.lit(int(top))).drop("_rank").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def load_lidar_database(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Load scans and packets into the tables below ``database``; one report row per recording and table with messages.

    ``vehicle``, ``trips``, ``bag_files``, ``sensors`` and ``laser_parameters`` hold each entry once; ``lidar2d`` and ``lidar3d`` refer
    to them by id.  Rejected messages go to ``quarantine`` with their reason.  Rows that are stored already stay as they are, so a
    second run adds nothing.
    """
    database = database or new_work_dir(spark, "lidar-database")
    checked = staged(checked_messages(spark, root), new_work_dir(spark, "lidar-messages"))
    sound = checked.where(F.col("reason").isNull())

    def add(table: str, rows: DataFrame, key: list[str], **how) -> DataFrame:
        return _add_new(spark, f"{database}/{table}", rows, key, **how)

    driven = read_table(spark, root, "trips").join(sound.select("trip_id").distinct(), "trip_id", "left_semi")
    vehicles = add("vehicle", driven.select("vehicle_name").distinct(), ["vehicle_name"])
    trips = add("trips", driven.join(vehicles.select("vehicle_name", F.col("id").alias("vehicle_id")), "vehicle_name").select(
        F.col("trip_id").alias("trip_number"), "trip_name", "trip_date", "vehicle_id"), ["trip_number"])
    bags = add("bag_files", sound.select("bag_file_name", F.col("trip_id").alias("trip_number")).distinct().join(
        trips.select("trip_number", F.col("id").alias("trips_id")), "trip_number").drop("trip_number"), ["bag_file_name"])
    units = read_table(spark, root, "equipment").join(sound.select("sensor_id").distinct(), "sensor_id", "left_semi")
    sensors = add("sensors", units.select(F.col("sensor_id").alias("sensor_number"), "sensor_type", "make", "serial_number"), ["sensor_number"])

    linked = (sound.join(bags.select("bag_file_name", F.col("id").alias("bag_files_id")), "bag_file_name")
              .join(sensors.select(F.col("sensor_number").alias("sensor_id"), F.col("id").alias("sensors_id")), "sensor_id"))
    scans, packets = (linked.where(F.col("table_name") == t) for t in ("lidar2d", "lidar3d"))
    settings = ["sensors_id", *SETTINGS]
    stored = add("laser_parameters", scans.select(*settings).distinct(), settings)
    same = F.lit(True)
    for c in settings:
        same = same & scans[c].eqNullSafe(stored[c])
    scans = scans.join(stored.withColumnRenamed("id", "laser_parameters_id"), same).select(
        "bag_file_name", "msg_index", "bag_files_id", scans["sensors_id"], "laser_parameters_id", "seconds", "nanoseconds", "record_time_ns", "latitude", "longitude", "altitude")
    arrays = read_table(spark, root, "bag_messages").where(F.col("topic") == SCAN_TOPIC).select("bag_file_name", "msg_index", "scan.scan_time", "scan.ranges", "scan.intensities")
    add("lidar2d", scans.join(arrays, ["bag_file_name", "msg_index"]).dropDuplicates(["bag_file_name", "msg_index"]).drop("bag_file_name"),
        ["bag_files_id", "msg_index"], per_recording=True)
    add("lidar3d", packets.select("bag_files_id", "msg_index", "sensors_id", "seq", "seconds", "nanoseconds", "record_time_ns", "hash_tag", "file_size"),
        ["bag_files_id", "msg_index"], per_recording=True)

    rejected, path = checked.where(F.col("reason").isNotNull()).select(*_MESSAGE, "sensor_id", "trip_id", "seq", "seconds", "nanoseconds", "reason"), f"{database}/quarantine"
    if table_exists(spark, path):
        rejected = rejected.join(spark.read.parquet(path), _MESSAGE, "left_anti")
    rejected.write.mode("append").parquet(path)

    good = F.col("reason").isNull()
    per_setting = checked.groupBy("bag_file_name", "table_name", "trip_id", "sensor_id", *SETTINGS).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(good).alias("_good"), F.count_if(good & F.col("located")).alias("_located"))
    return per_setting.groupBy("bag_file_name", "table_name", "trip_id").agg(
        F.sum("_n").alias("rows_routed"), F.sum("_good").alias("rows_loaded"), F.sum(F.col("_n") - F.col("_good")).alias("rows_rejected"),
        F.sum("_located").alias("rows_located"), F.count_if((F.col("_good") > 0) & (F.col("table_name") == "lidar2d")).alias("scan_settings"))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

LIDAR_LOADS_SQL = f"""WITH context AS ({SENSOR_CONTEXT_SQL}), pose AS ({LATEST_FIX_PER_SCAN_SQL}),
m AS (SELECT DISTINCT 'lidar2d' AS table_name, bag_file_name, msg_index, topic, record_time_ns AS t, header.stamp.secs AS secs, header.stamp.nsecs AS nsecs, false AS lacking,
    {{{', '.join(f"'{c}': scan.{c}" for c in SETTINGS)}}} AS setting FROM bag_messages WHERE topic = '{SCAN_TOPIC}'
  UNION ALL SELECT DISTINCT 'lidar3d', bag_file_name, msg_index, topic, record_time_ns, header.stamp.secs, header.stamp.nsecs,
    data IS NULL OR header.seq IS NULL OR header.stamp.secs IS NULL OR header.stamp.nsecs IS NULL, NULL FROM payload_messages WHERE topic = '{PACKET_TOPIC}'),
c AS (SELECT m.*, context.sensor_id, context.trip_id, context.sensor_id IS NULL OR context.trip_id IS NULL OR lacking AS bad
  FROM m LEFT JOIN context USING (bag_file_name, msg_index, topic)),
d AS (SELECT *, bad OR (table_name = 'lidar2d' AND secs IS NOT NULL AND nsecs IS NOT NULL
  AND row_number() OVER (PARTITION BY table_name, bad, sensor_id, secs, nsecs ORDER BY t, bag_file_name, msg_index) > 1) AS rejected FROM c)
SELECT d.bag_file_name, table_name, trip_id, count(*) AS rows_routed, count(*) FILTER (NOT rejected) AS rows_loaded, count(*) FILTER (rejected) AS rows_rejected,
  count(*) FILTER (NOT rejected AND table_name = 'lidar2d' AND fix_msg_index IS NOT NULL) AS rows_located,
  count(DISTINCT {{'s': sensor_id, 'v': setting}}) FILTER (NOT rejected AND table_name = 'lidar2d') AS scan_settings
FROM d LEFT JOIN pose USING (bag_file_name, msg_index) GROUP BY ALL"""
