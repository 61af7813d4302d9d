"""Catalog jobs: trip recordings, message context, trips, configuration, pose, spatial lookup.

The catalog tables (trips, base stations, equipment) are small next to the
message tables; joins against them are equi-joins the planner broadcasts
when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.names import strip_quotes
from sensorlake.functions.times import ns_to_timestamp
from sensorlake.operators import payloads as P
from sensorlake.operators.joins import as_of_interval, asof_latest, validity_intervals, within_radius
from sensorlake.plans.conformed import recordings
from sensorlake.sources.tables import all_envelopes, distinct_envelopes, distinct_messages, read_table
from sensorlake.specs import specs_of_kind

GGA_TOPICS = [s.topic for s in specs_of_kind("gga")]
FRONT_GGA = "/GPS_SparkFun_Front_GGA"
SCAN_TOPIC = "/sick_lms_5xx/scan"

# Scans take the latest front fix at most this many nanoseconds older (0.2 s).
POSE_TOLERANCE_NS = 200_000_000
# Images take the latest front fix of their trip at most this many nanoseconds older (1 s).
IMAGE_TOLERANCE_NS = 1_000_000_000
# Fixes within this many metres of a base station are reported by the spatial lookup.
STATION_RADIUS_M = 200.0


def recording_span(spark: SparkSession, root: str) -> DataFrame:
    """``(bag_file_name, time_started, time_ended)``: least and greatest record time of both tables."""
    env = all_envelopes(spark, root)
    span = env.groupBy("bag_file_name").agg(F.min("record_time_ns").alias("_min"), F.max("record_time_ns").alias("_max"))
    return span.select("bag_file_name", ns_to_timestamp("_min").alias("time_started"),
                       ns_to_timestamp("_max").alias("time_ended"))


def trip_recordings(trips: DataFrame) -> DataFrame:
    """Distinct ``(trip_id, bag_file_name)`` pairs of the trips' recording lists."""
    return (trips.select("trip_id", F.explode("bag_file_names").alias("bag_file_name"))
            .where(F.col("bag_file_name").isNotNull()).distinct())


def listing_by_name(listing: DataFrame) -> DataFrame:
    """Size and path per listed file name; the lexically smallest path when a name repeats."""
    return listing.groupBy("file_name").agg(
        F.min_by("size_bytes", "path").alias("bag_file_size"), F.min("path").alias("bag_file_path"))


def bag_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """The trip catalog's recordings table: trip, size, path, first and last record time, parsed flag."""
    pairs = trip_recordings(read_table(spark, root, "trips"))
    listed = listing_by_name(read_table(spark, root, "bag_listing"))
    out = (pairs.join(listed, pairs["bag_file_name"] == listed["file_name"], "left").drop("file_name")
           .join(recording_span(spark, root), "bag_file_name", "left"))
    return out.select("trip_id", "bag_file_name", "bag_file_size", "bag_file_path", "time_started",
                      "time_ended", F.lit(False).alias("parsed"))


def recording_context(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor message with its sensor, recording, trip, vehicle and base station."""
    eq = read_table(spark, root, "equipment").where(F.col("topic").isNotNull())
    bm = read_table(spark, root, "bag_messages").select(
        "bag_file_name", "msg_index", "topic", "record_time_ns",
        F.when(F.col("topic").isin(GGA_TOPICS), strip_quotes("gga.BaseStationID")).alias("base_station_name"))
    pm = read_table(spark, root, "payload_messages").select(
        "bag_file_name", "msg_index", "topic", "record_time_ns", F.lit(None).cast("string").alias("base_station_name"))
    sensor_topics = eq.select("topic").distinct()
    cols = ["topic", "record_time_ns", "base_station_name"]
    msgs = (distinct_messages(bm.join(sensor_topics, "topic", "left_semi"), *cols)
            .unionByName(distinct_messages(pm.join(sensor_topics, "topic", "left_semi"), *cols)))
    msgs = msgs.withColumn("_ts", ns_to_timestamp("record_time_ns"))
    intervals = validity_intervals(eq.select("topic", F.col("valid_from").cast("timestamp").alias("valid_from"),
                                             "sensor_id"), "topic", "valid_from", "sensor_id")
    with_sensor = as_of_interval(msgs, intervals, "topic", "_ts", "valid_from", "sensor_id")
    trips = read_table(spark, root, "trips")
    first_trip = trip_recordings(trips).groupBy("bag_file_name").agg(F.min("trip_id").alias("trip_id"))
    trip_info = first_trip.join(trips.select("trip_id", "trip_name", "vehicle_name"), "trip_id")
    names = read_table(spark, root, "base_stations").select(F.col("base_station_name").alias("_known")).distinct()
    out = (with_sensor.join(trip_info, "bag_file_name", "left")
           .join(names, F.col("base_station_name") == F.col("_known"), "left"))
    known = F.when(F.col("base_station_name").isNotNull(), F.col("_known").isNotNull())
    return out.select("bag_file_name", "msg_index", "topic", "sensor_id", "trip_id", "trip_name", "vehicle_name",
                      "base_station_name", known.alias("station_known"))


def trip_context(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip: crew, drivers, stations, weather, recordings and message volume."""
    trips = read_table(spark, root, "trips")
    names = F.transform("crew", lambda m: F.struct(m["first_name"].alias("f"), m["last_name"].alias("l")))
    drivers = F.transform(
        F.filter("crew", lambda m: (m["drove"] == F.lit(True)) & m["first_name"].isNotNull() & m["last_name"].isNotNull()),
        lambda m: F.concat_ws(" ", m["first_name"], m["last_name"]))
    base = trips.select(
        "trip_id", "trip_name", "trip_date",
        F.size(F.array_distinct(names)).cast("int").alias("crew_count"),
        F.array_sort(F.array_distinct(drivers)).alias("drivers"),
        F.array_sort(F.array_distinct(F.array_compact("stations_planned"))).alias("stations_planned"),
        F.array_sort(F.array_distinct(F.array_compact("stations_visited"))).alias("stations_visited"),
        F.lower(F.trim(F.col("conditions.weather_condition"))).alias("weather"),
        F.col("conditions.road_wet").alias("road_wet"),
        F.size(F.array_distinct(F.array_compact("bag_file_names"))).cast("int").alias("bag_count"))
    pairs = trip_recordings(trips)
    listed = read_table(spark, root, "bag_listing").select(F.col("file_name").alias("bag_file_name")).distinct()
    listed_counts = pairs.join(listed, "bag_file_name", "left_semi").groupBy("trip_id").agg(
        F.count(F.lit(1)).cast("int").alias("listed_bags"))
    per_bag = (distinct_envelopes(spark, root)
               .groupBy("bag_file_name").agg(F.count(F.lit(1)).alias("_n")))
    volume = pairs.join(per_bag, "bag_file_name").groupBy("trip_id").agg(F.sum("_n").alias("message_count"))
    out = base.join(listed_counts, "trip_id", "left").join(volume, "trip_id", "left")
    return out.select("trip_id", "trip_name", "trip_date", "crew_count", "drivers", "stations_planned",
                      "stations_visited", "weather", "road_wet", "bag_count",
                      F.coalesce("listed_bags", F.lit(0)).cast("int").alias("listed_bags"),
                      F.coalesce("message_count", F.lit(0)).cast("bigint").alias("message_count"))


# Parameter set of each equipment type, in the vehicle configuration's order.
PARAMETER_SETS = (("camera", ("camera",)), ("code", ()), ("encoder", ("encoder",)), ("gps", ("gps",)),
                  ("imu", ("imu",)), ("lidar", ("lidar2d", "lidar3d")), ("trigger", ("trigger",)),
                  ("system", ("computer",)), ("vehicle", ("vehicle",)))


def resolve_configuration(spark: SparkSession, root: str) -> DataFrame:
    """The current vehicle configuration: its nine parameter sets with purchase and installation records.

    For each parameter set, the active unit per mount position (topic, or
    mount location for units without a topic) is the one installed last;
    a set with no unit gives one row of NULLs.
    """
    eq = read_table(spark, root, "equipment")
    sets = spark.createDataFrame([(name, t) for name, types in PARAMETER_SETS for t in (types or (None,))],
                                 "parameter_set string, sensor_type string")
    slot = F.coalesce(F.col("topic"), F.col("mount_location"), F.col("sensor_type"))
    active = (eq.withColumn("_slot", slot).groupBy("sensor_type", "_slot")
              .agg(F.max_by(F.struct(*eq.columns), F.struct("valid_from", F.col("sensor_id"))).alias("u"))
              .select("u.*"))
    out = sets.join(active, "sensor_type", "left")
    return out.select(
        F.lit(1).alias("configuration_id"), "parameter_set", "sensor_type", "sensor_id", "topic",
        F.struct("make", "serial_number", "property_tag", "purchase_date").alias("purchase"),
        F.struct("installation_date", "mount_location", "orientation", "calibration").alias("installation"),
        "nominal_rate_hz", "valid_from")


def attach_pose(spark: SparkSession, root: str, tolerance_ns: int = POSE_TOLERANCE_NS) -> DataFrame:
    """Each laser scan with the latest front-antenna fix at or before it, within the tolerance."""
    bm = read_table(spark, root, "bag_messages")
    scans = distinct_messages(bm.where(F.col("topic") == SCAN_TOPIC).select(
        "bag_file_name", "msg_index", "record_time_ns"), "record_time_ns")
    fixes = distinct_messages(bm.where(F.col("topic") == FRONT_GGA).select(
        "bag_file_name", "msg_index", "record_time_ns", F.col("gga.Latitude").alias("latitude"),
        F.col("gga.Longitude").alias("longitude"), F.col("gga.Altitude").alias("altitude")),
        "record_time_ns", "latitude", "longitude", "altitude")
    fixes = fixes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & ~F.isnan("latitude") & ~F.isnan("longitude"))
    posed = asof_latest(scans, fixes, "bag_file_name", "record_time_ns", "msg_index", tolerance_ns,
                        ["latitude", "longitude", "altitude"])
    return posed.select("bag_file_name", "msg_index", F.col("match_msg_index").alias("fix_msg_index"),
                        "latitude", "longitude", "altitude")


def georeference_images(spark: SparkSession, root: str, tolerance_ns: int = IMAGE_TOLERANCE_NS) -> DataFrame:
    """Where the van was when each indexed camera image was taken.

    Camera recordings hold no fixes, so an image takes the latest front-antenna fix of any recording of its trip,
    if one lies within the tolerance.  An image without a trip or a fix keeps its row.
    """
    pairs = trip_recordings(read_table(spark, root, "trips"))
    first_trip = pairs.groupBy("bag_file_name").agg(F.min("trip_id").alias("trip_id"))
    payloads = read_table(spark, root, "payload_messages")
    images = P.first_camera_frames(payloads).select("topic", "file_name", "bag_file_name", "msg_index", "record_time_ns")
    fixes = distinct_messages(read_table(spark, root, "bag_messages").where(F.col("topic") == FRONT_GGA).select(
        "bag_file_name", "msg_index", "record_time_ns", F.col("gga.Latitude").alias("latitude"),
        F.col("gga.Longitude").alias("longitude"), F.col("gga.Altitude").alias("altitude")),
        "record_time_ns", "latitude", "longitude", "altitude")
    fixes = fixes.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                        & ~F.isnan("latitude") & ~F.isnan("longitude"))
    fixes = fixes.join(pairs, "bag_file_name").withColumn("fix", F.struct("bag_file_name", "msg_index")).drop("bag_file_name", "msg_index")
    placed = asof_latest(images.join(first_trip, "bag_file_name", "left"), fixes, "trip_id", "record_time_ns", "fix", tolerance_ns,
                         ["latitude", "longitude", "altitude"])
    return placed.select("topic", "file_name", "bag_file_name", "msg_index", "trip_id", F.col("match_fix.bag_file_name").alias("fix_bag_file_name"),
                         F.col("match_fix.msg_index").alias("fix_msg_index"), "latitude", "longitude", "altitude")


def spatial_lookup(spark: SparkSession, root: str, radius_m: float = STATION_RADIUS_M) -> DataFrame:
    """GGA fixes within ``radius_m`` of each base station, with the distance."""
    bm = read_table(spark, root, "bag_messages").where(F.col("topic").isin(GGA_TOPICS))
    fixes = distinct_messages(bm.select("bag_file_name", "msg_index", F.col("gga.Latitude").alias("lat"),
                                        F.col("gga.Longitude").alias("lon")), "lat", "lon")
    fixes = fixes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon"))
    stations = read_table(spark, root, "base_stations").select(
        "base_station_name", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon"))
    pairs = within_radius(fixes, stations, radius_m)
    return pairs.select("base_station_name", "bag_file_name", "msg_index", "distance_m")


def index_lidar_packets(spark: SparkSession, root: str) -> DataFrame:
    """LiDAR packets indexed by content hash, one row per distinct payload per vendor table."""
    return P.index_lidar_packets(read_table(spark, root, "payload_messages"), recordings(spark, root),
                                 read_table(spark, root, "equipment"))


def index_camera_frames(spark: SparkSession, root: str) -> DataFrame:
    """Camera frames of camera recordings indexed by MD5 file name, unique per topic and name."""
    return P.index_camera_frames(read_table(spark, root, "payload_messages"), recordings(spark, root))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

_SPAN_SQL = """SELECT bag_file_name, make_timestamp(min(t) // 1000) AS time_started,
  make_timestamp(max(t) // 1000) AS time_ended
FROM (SELECT bag_file_name, record_time_ns AS t FROM bag_messages
  UNION ALL SELECT bag_file_name, record_time_ns FROM payload_messages) e GROUP BY bag_file_name"""

TRIP_RECORDINGS_SQL = f"""WITH p AS (SELECT DISTINCT trip_id, unnest(bag_file_names) AS bag_file_name FROM trips),
l AS (SELECT file_name, arg_min(size_bytes, path) AS bag_file_size, min(path) AS bag_file_path FROM bag_listing
  GROUP BY file_name)
SELECT p.trip_id, p.bag_file_name, l.bag_file_size, l.bag_file_path,
  s.time_started AT TIME ZONE 'UTC' AS time_started, s.time_ended AT TIME ZONE 'UTC' AS time_ended, false AS parsed
FROM p LEFT JOIN l ON l.file_name = p.bag_file_name LEFT JOIN ({_SPAN_SQL}) s USING (bag_file_name)
WHERE p.bag_file_name IS NOT NULL"""

_DISTINCT_BOTH_SQL = """SELECT bag_file_name, msg_index FROM (SELECT DISTINCT bag_file_name, msg_index FROM bag_messages) b
UNION ALL SELECT bag_file_name, msg_index FROM (SELECT DISTINCT bag_file_name, msg_index FROM payload_messages) p"""

TRIP_SUMMARY_SQL = f"""WITH p AS (SELECT DISTINCT trip_id, unnest(bag_file_names) AS bag_file_name FROM trips),
lb AS (SELECT trip_id, count(*) AS n FROM p WHERE bag_file_name IN (SELECT file_name FROM bag_listing) GROUP BY trip_id),
v AS (SELECT p.trip_id, count(*) AS n FROM p JOIN ({_DISTINCT_BOTH_SQL}) m USING (bag_file_name) GROUP BY p.trip_id)
SELECT t.trip_id, t.trip_name, t.trip_date,
  CAST(len(list_distinct(list_transform(t.crew, lambda c: [c.first_name, c.last_name]))) AS INTEGER) AS crew_count,
  list_sort(list_distinct(list_transform(list_filter(t.crew, lambda c: c.drove AND c.first_name IS NOT NULL
    AND c.last_name IS NOT NULL), lambda c: c.first_name || ' ' || c.last_name))) AS drivers,
  list_sort(list_distinct(t.stations_planned)) AS stations_planned,
  list_sort(list_distinct(t.stations_visited)) AS stations_visited,
  lower(trim(t.conditions.weather_condition)) AS weather, t.conditions.road_wet AS road_wet,
  CAST(len(list_distinct(t.bag_file_names)) AS INTEGER) AS bag_count,
  CAST(coalesce(lb.n, 0) AS INTEGER) AS listed_bags, CAST(coalesce(v.n, 0) AS BIGINT) AS message_count
FROM trips t LEFT JOIN lb USING (trip_id) LEFT JOIN v USING (trip_id)"""

LATEST_FIX_PER_SCAN_SQL = f"""WITH s AS (SELECT DISTINCT bag_file_name, msg_index, record_time_ns FROM bag_messages
  WHERE topic = '{SCAN_TOPIC}'),
f AS (SELECT DISTINCT bag_file_name, msg_index, record_time_ns, struct_extract(gga, 'Latitude') AS lat,
  struct_extract(gga, 'Longitude') AS lon, struct_extract(gga, 'Altitude') AS alt FROM bag_messages
  WHERE topic = '{FRONT_GGA}' AND struct_extract(gga, 'Latitude') IS NOT NULL
    AND struct_extract(gga, 'Longitude') IS NOT NULL AND NOT isnan(struct_extract(gga, 'Latitude'))
    AND NOT isnan(struct_extract(gga, 'Longitude'))),
best AS (SELECT s.bag_file_name, s.msg_index,
  arg_max({{'i': f.msg_index, 'lat': f.lat, 'lon': f.lon, 'alt': f.alt}}, {{'t': f.record_time_ns, 'i': f.msg_index}}) AS b
  FROM s JOIN f ON f.bag_file_name = s.bag_file_name AND f.record_time_ns <= s.record_time_ns
    AND f.record_time_ns >= s.record_time_ns - {POSE_TOLERANCE_NS}
  GROUP BY s.bag_file_name, s.msg_index)
SELECT s.bag_file_name, s.msg_index, best.b.i AS fix_msg_index, best.b.lat AS latitude, best.b.lon AS longitude,
  best.b.alt AS altitude FROM s LEFT JOIN best USING (bag_file_name, msg_index)"""

STATION_NEIGHBOURS_SQL = f"""WITH f AS (SELECT DISTINCT bag_file_name, msg_index, struct_extract(gga, 'Latitude') AS lat,
  struct_extract(gga, 'Longitude') AS lon FROM bag_messages
  WHERE topic IN ({", ".join(f"'{t}'" for t in GGA_TOPICS)}) AND struct_extract(gga, 'Latitude') IS NOT NULL
    AND struct_extract(gga, 'Longitude') IS NOT NULL AND NOT isnan(struct_extract(gga, 'Latitude'))
    AND NOT isnan(struct_extract(gga, 'Longitude'))),
d AS (SELECT b.base_station_name, f.bag_file_name, f.msg_index,
  2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(f.lat - b.latitude) / 2), 2)
    + cos(radians(b.latitude)) * cos(radians(f.lat)) * pow(sin(radians(f.lon - b.longitude) / 2), 2)))) AS distance_m
  FROM base_stations b, f)
SELECT * FROM d WHERE distance_m <= {STATION_RADIUS_M}"""

_REC_SQL = """SELECT bag_file_name, CAST(row_number() OVER (ORDER BY bag_file_name) AS INTEGER) AS bag_files_id
FROM (SELECT bag_file_name FROM bag_messages UNION SELECT bag_file_name FROM payload_messages) n"""

LIDAR_INDEX_SQL = f"""WITH p AS (SELECT bag_file_name, msg_index, topic,
  CASE topic WHEN '/velodyne_packets' THEN 'velodyne_lidar' ELSE 'ouster_lidar' END AS table_name, record_time_ns,
  struct_extract(struct_extract(header, 'stamp'), 'secs') AS secs,
  struct_extract(struct_extract(header, 'stamp'), 'nsecs') AS nsecs, sha256(data) AS hash_tag,
  CAST(octet_length(data) AS BIGINT) AS file_size FROM payload_messages
  WHERE topic IN ('/velodyne_packets', '/ouster_packets') AND data IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1),
k AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY table_name, hash_tag
  ORDER BY record_time_ns, bag_file_name, msg_index) = 1),
loc AS (SELECT topic, arg_max(mount_location, valid_from) AS location FROM equipment WHERE topic IS NOT NULL
  GROUP BY topic)
SELECT k.table_name, k.hash_tag, rec.bag_files_id, k.bag_file_name, k.msg_index, loc.location, k.file_size,
  CAST(k.secs AS DOUBLE) + CAST(k.nsecs AS DOUBLE) / CAST(1e9 AS DOUBLE) AS file_time,
  k.secs AS ros_seconds, k.nsecs AS ros_nanoseconds,
  CAST(k.secs AS DOUBLE) + CAST(k.nsecs AS DOUBLE) / CAST(1e9 AS DOUBLE) AS ros_publish_time,
  CAST(k.record_time_ns AS DOUBLE) / CAST(1e9 AS DOUBLE) AS ros_record_time
FROM k LEFT JOIN ({_REC_SQL}) rec USING (bag_file_name) LEFT JOIN loc USING (topic)"""

CAMERA_INDEX_SQL = f"""WITH p AS (SELECT bag_file_name, msg_index, topic, record_time_ns,
  struct_extract(struct_extract(header, 'stamp'), 'secs') AS seconds,
  struct_extract(struct_extract(header, 'stamp'), 'nsecs') AS nanoseconds, md5(data) AS file_name,
  CAST(octet_length(data) AS BIGINT) AS image_size FROM payload_messages
  WHERE length(bag_file_name) > 37 AND contains(topic, '/image') AND data IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1),
k AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY topic, file_name
  ORDER BY record_time_ns, bag_file_name, msg_index) = 1)
SELECT k.topic, k.file_name, rec.bag_files_id, k.bag_file_name, k.msg_index, k.image_size, k.seconds, k.nanoseconds,
  CAST(k.seconds AS DOUBLE) + CAST(k.nanoseconds AS DOUBLE) / CAST(1e9 AS DOUBLE) AS time,
  CAST(k.record_time_ns AS DOUBLE) / CAST(1e9 AS DOUBLE) AS record_time
FROM k LEFT JOIN ({_REC_SQL}) rec USING (bag_file_name)"""

# Each image with the latest fix of its trip, compared pair by pair.
IMAGE_POSITIONS_SQL = f"""WITH img AS ({CAMERA_INDEX_SQL}),
p AS (SELECT DISTINCT trip_id, bag_file_name FROM (SELECT trip_id, unnest(bag_file_names) AS bag_file_name FROM trips) b),
t AS (SELECT bag_file_name, min(trip_id) AS trip_id FROM p GROUP BY bag_file_name),
i AS (SELECT img.topic, img.file_name, img.bag_file_name, img.msg_index, t.trip_id, max(m.record_time_ns) AS ns FROM img
  JOIN payload_messages m ON m.bag_file_name = img.bag_file_name AND m.msg_index = img.msg_index
  LEFT JOIN t ON t.bag_file_name = img.bag_file_name GROUP BY ALL),
f AS (SELECT DISTINCT p.trip_id, b.bag_file_name AS bag, b.msg_index AS idx, b.record_time_ns AS t, b.gga.Latitude AS la, b.gga.Longitude AS lo,
  b.gga.Altitude AS al FROM bag_messages b JOIN p ON p.bag_file_name = b.bag_file_name WHERE b.topic = '{FRONT_GGA}'
  AND b.gga.Latitude IS NOT NULL AND b.gga.Longitude IS NOT NULL AND NOT isnan(b.gga.Latitude) AND NOT isnan(b.gga.Longitude))
SELECT i.topic, i.file_name, i.bag_file_name, i.msg_index, i.trip_id, f.bag AS fix_bag_file_name, f.idx AS fix_msg_index,
  f.la AS latitude, f.lo AS longitude, f.al AS altitude
FROM i LEFT JOIN f ON f.trip_id = i.trip_id AND f.t <= i.ns AND f.t >= i.ns - {IMAGE_TOLERANCE_NS}
QUALIFY row_number() OVER (PARTITION BY i.topic, i.file_name ORDER BY f.t DESC NULLS LAST, f.bag DESC, f.idx DESC) = 1"""

SENSOR_CONTEXT_SQL = f"""WITH m AS (
  SELECT * FROM (SELECT bag_file_name, msg_index, topic, record_time_ns,
    CASE WHEN topic IN ({", ".join(f"'{t}'" for t in GGA_TOPICS)})
      THEN trim(struct_extract(gga, 'BaseStationID'), '"') END AS base_station_name FROM bag_messages
    QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1) b
  UNION ALL
  SELECT * FROM (SELECT bag_file_name, msg_index, topic, record_time_ns, CAST(NULL AS VARCHAR) FROM payload_messages
    QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1) p),
ms AS (SELECT * FROM m WHERE topic IN (SELECT topic FROM equipment WHERE topic IS NOT NULL)),
sens AS (SELECT ms.bag_file_name, ms.msg_index, arg_min(e.sensor_id, {{'v': -epoch_us(e.valid_from), 'i': e.sensor_id}}) AS sensor_id
  FROM ms JOIN equipment e ON e.topic = ms.topic
    AND epoch_us(e.valid_from) <= ms.record_time_ns // 1000
  GROUP BY ms.bag_file_name, ms.msg_index, ms.topic),
tr AS (SELECT bag_file_name, min(trip_id) AS trip_id FROM (SELECT trip_id, unnest(bag_file_names) AS bag_file_name
  FROM trips) x GROUP BY bag_file_name)
SELECT ms.bag_file_name, ms.msg_index, ms.topic, sens.sensor_id, tr.trip_id, t.trip_name, t.vehicle_name,
  ms.base_station_name,
  CASE WHEN ms.base_station_name IS NULL THEN NULL
       ELSE ms.base_station_name IN (SELECT base_station_name FROM base_stations) END AS station_known
FROM ms LEFT JOIN sens ON sens.bag_file_name = ms.bag_file_name AND sens.msg_index = ms.msg_index
  AND sens.sensor_id IN (SELECT sensor_id FROM equipment WHERE topic = ms.topic)
LEFT JOIN tr ON tr.bag_file_name = ms.bag_file_name LEFT JOIN trips t ON t.trip_id = tr.trip_id"""
