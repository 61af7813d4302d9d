"""What the van did and saw on its drives: sensors on one timeline, attitude, covered road and scanned ground."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import EARTH_RADIUS_M
from sensorlake.functions.times import ns_to_timestamp
from sensorlake.operators.joins import asof_latest
from sensorlake.operators.tracks import finite
from sensorlake.plans.catalog import FRONT_GGA, POSE_TOLERANCE_NS, SCAN_TOPIC, attach_pose, trip_recordings
from sensorlake.sources.tables import distinct_messages, read_table

FRONT_VTG, REAR_LEFT_GGA, REAR_RIGHT_GGA = "/GPS_SparkFun_Front_VTG", "/GPS_SparkFun_RearLeft_GGA", "/GPS_SparkFun_RearRight_GGA"

# The common timeline has ten intervals a second; a state holds for one second.
INTERVAL_NS = 100_000_000
STATE_NS = 1_000_000_000
# Intervals that one task orders (10 minutes).
TIMELINE_SLICE_NS = 600_000_000_000

# Columns of the timeline: topic, and the message's values by name.
STATES = {
    FRONT_GGA: {"latitude": "gga.Latitude", "longitude": "gga.Longitude", "altitude": "gga.Altitude"},
    FRONT_VTG: {"true_track": "vtg.TrueTrack", "speed_kmph": "vtg.SpdOverGrndKmph"},
    "/parseEncoder": {"c1": "encoder.C1", "c2": "encoder.C2", "c3": "encoder.C3", "c4": "encoder.C4"},
    "/parseTrigger": {"trigger_mode_counts": "trigger.mode_counts"},
    SCAN_TOPIC: {"scan_msg_index": "msg_index"},
}

# Fixes of one drive in one cell that are further apart than this belong to two passes.
PASS_GAP_NS = 60_000_000_000
ROAD_CELLS_PER_DEGREE = 10_000
SCAN_CELLS_PER_DEGREE = 100_000


def synchronize_sensors(spark: SparkSession, root: str, slice_ns: int = TIMELINE_SLICE_NS) -> DataFrame:
    """The latest state of each sensor at the end of every tenth of a second in which any of them sent a message.

    A state older than one second is NULL.  ``slice_ns`` must be a multiple of the interval and longer than a state holds.
    """
    messages = read_table(spark, root, "bag_messages").where(F.col("topic").isin(list(STATES)))
    start = F.col("record_time_ns") - F.pmod("record_time_ns", F.lit(INTERVAL_NS))
    when = F.struct("record_time_ns", "msg_index")
    # Copies of a message change no maximum, so they need no pass of their own.
    latest = [F.max_by(F.struct(*[F.col(c).alias(n) for n, c in values.items()]), F.when(F.col("topic") == topic, when)).alias(f"_{k}")
              for k, (topic, values) in enumerate(STATES.items())]
    intervals = messages.groupBy("bag_file_name", start.alias("interval_start_ns")).agg(*latest)
    # Each slice also sees the intervals just before it, whose states may still hold.
    own = F.col("interval_start_ns") - F.pmod("interval_start_ns", F.lit(slice_ns))
    later = F.col("interval_start_ns") + STATE_NS
    seen = intervals.withColumn("_own", own).withColumn("_slice", F.explode(F.array_distinct(F.array(own, later - F.pmod(later, F.lit(slice_ns))))))
    held = Window.partitionBy("bag_file_name", "_slice").orderBy("interval_start_ns").rangeBetween(INTERVAL_NS - STATE_NS, 0)
    states = seen.select("bag_file_name", "interval_start_ns", "_own", "_slice",
                         *[F.last(f"_{k}", ignorenulls=True).over(held).alias(f"_{k}") for k in range(len(STATES))])
    return states.where(F.col("_own") == F.col("_slice")).select(
        "bag_file_name", "interval_start_ns", *[F.col(f"_{k}.{name}") for k, values in enumerate(STATES.values()) for name in values])


def _fixes(messages: DataFrame, topic: str, prefix: str = "") -> DataFrame:
    names = {f"{prefix}latitude": "gga.Latitude", f"{prefix}longitude": "gga.Longitude", f"{prefix}altitude": "gga.Altitude"}
    fixes = messages.where(F.col("topic") == topic).select("bag_file_name", "msg_index", "record_time_ns", *[F.col(c).alias(n) for n, c in names.items()])
    for name in names:
        fixes = fixes.where(finite(F.col(name)))
    return distinct_messages(fixes, *fixes.columns)


def vehicle_attitude(spark: SparkSession, root: str, tolerance_ns: int = POSE_TOLERANCE_NS) -> DataFrame:
    """Roll, pitch and yaw in degrees at every front fix, from the latest fixes of both rear antennas.

    Yaw runs clockwise from north; pitch is positive with the nose up, roll with the left side up.  All are NULL
    without both partners, and an angle is NULL where its line has no horizontal length.
    """
    messages = read_table(spark, root, "bag_messages")
    found = _fixes(messages, FRONT_GGA)
    for topic, side in ((REAR_LEFT_GGA, "left"), (REAR_RIGHT_GGA, "right")):
        found = asof_latest(found, _fixes(messages, topic, f"{side}_"), "bag_file_name", "record_time_ns", "msg_index", tolerance_ns,
                            [f"{side}_latitude", f"{side}_longitude", f"{side}_altitude"]).drop("match_msg_index")

    def metres(side: str) -> tuple[Column, Column, Column]:
        """North, east and up of a rear antenna, seen from the front one."""
        return (F.radians(F.col(f"{side}_latitude") - F.col("latitude")) * EARTH_RADIUS_M,
                F.radians(F.col(f"{side}_longitude") - F.col("longitude")) * EARTH_RADIUS_M * F.cos(F.radians("latitude")),
                F.col(f"{side}_altitude") - F.col("altitude"))

    left, right = metres("left"), metres("right")
    ahead = [-(a + b) / 2 for a, b in zip(left, right)]
    across = [a - b for a, b in zip(left, right)]
    lines = found.select("bag_file_name", "msg_index", *[c.alias(f"{line}_{axis}") for line, axes in (("ahead", ahead), ("across", across))
                                                          for axis, c in zip(("north", "east", "up"), axes)])

    def above_horizontal(line: str) -> Column:
        length = F.hypot(f"{line}_north", f"{line}_east")
        return F.when(length > 0, F.degrees(F.atan2(f"{line}_up", length)))

    turn = F.degrees(F.atan2("ahead_east", "ahead_north"))
    turn = F.when(turn < 0, turn + 360).otherwise(turn)
    # A turn just short of north can round up to the full circle.
    yaw = F.when(F.hypot("ahead_north", "ahead_east") > 0, F.when(turn < 360, F.abs(turn)).otherwise(F.when(turn.isNotNull(), 0.0)))
    return lines.select("bag_file_name", "msg_index", above_horizontal("across").alias("roll"), above_horizontal("ahead").alias("pitch"), yaw.alias("yaw"))


def road_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How often and when last each small cell of road was driven, and how far its passes differ in mean height.

    A drive is a whole trip, or a recording that is in none.
    """
    inside = (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)
    fixes = _fixes(read_table(spark, root, "bag_messages"), FRONT_GGA).where(inside)
    trip = trip_recordings(read_table(spark, root, "trips")).groupBy("bag_file_name").agg(F.min("trip_id").alias("trip_id"))
    cell, drive = ["cell_lat", "cell_lon"], ["trip_id", "_alone"]
    placed = fixes.join(trip, "bag_file_name", "left").select(
        *[F.floor(F.col(c) * F.lit(float(ROAD_CELLS_PER_DEGREE))).cast("bigint").alias(n) for n, c in zip(cell, ("latitude", "longitude"))],
        "trip_id", F.when(F.col("trip_id").isNull(), F.col("bag_file_name")).alias("_alone"), "record_time_ns", "altitude")
    # Fixes within one slice as long as the gap are always one pass, so a van parked for hours is a row a minute from here on.
    slices = placed.groupBy(*cell, *drive, (F.col("record_time_ns") - F.pmod("record_time_ns", F.lit(PASS_GAP_NS))).alias("_slice")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("altitude").alias("_height"), F.min("record_time_ns").alias("_from"), F.max("record_time_ns").alias("_to"))
    order = Window.partitionBy(*cell, *drive).orderBy("_slice")
    begins = F.coalesce(F.col("_from") - F.lag("_to").over(order) > PASS_GAP_NS, F.lit(True))
    numbered = slices.withColumn("_begins", begins.cast("int")).withColumn("_pass", F.sum("_begins").over(order))
    passes = numbered.groupBy(*cell, *drive, "_pass").agg(F.sum("_n").alias("_n"), (F.sum("_height") / F.sum("_n")).alias("_mean"), F.max("_to").alias("_to"))
    drives = passes.groupBy(*cell, *drive).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_passes"), F.min("_mean").alias("_low"), F.max("_mean").alias("_high"), F.max("_to").alias("_to"))
    return drives.groupBy(*cell).agg(
        F.sum("_n").alias("fix_count"), F.count(F.lit(1)).alias("drive_count"), F.sum("_passes").alias("pass_count"),
        ns_to_timestamp(F.max("_to")).alias("last_mapped"), (F.max("_high") - F.min("_low")).alias("height_spread_m"))


def build_scan_map(spark: SparkSession, root: str, tolerance_ns: int = POSE_TOLERANCE_NS) -> DataFrame:
    """Hits and mean brightness of the 2D laser scanner per small cell of ground.

    Every return of a scan is placed from the scan's position and the van's heading; scans that lack either are left out.
    """
    messages = read_table(spark, root, "bag_messages")
    scans = distinct_messages(messages.where(F.col("topic") == SCAN_TOPIC), "record_time_ns")
    tracks = distinct_messages(messages.where((F.col("topic") == FRONT_VTG) & finite(F.col("vtg.TrueTrack"))).select(
        "bag_file_name", "msg_index", "record_time_ns", F.col("vtg.TrueTrack").cast("double").alias("track")), "record_time_ns", "track")
    headed = asof_latest(scans, tracks, "bag_file_name", "record_time_ns", "msg_index", tolerance_ns, ["track"])
    key = ["bag_file_name", "msg_index"]
    poses = (attach_pose(spark, root, tolerance_ns).where(F.col("fix_msg_index").isNotNull()).select(*key, "latitude", "longitude")
             .join(headed.where(F.col("track").isNotNull()).select(*key, "track"), key))
    # The arrays meet their pose first and lose their copies where they are then.
    located = (messages.where(F.col("topic") == SCAN_TOPIC).select(*key, "scan").join(poses, key).dropDuplicates(key))
    returns = located.select(*key, "latitude", "longitude", "track", "scan.angle_min", "scan.angle_increment", "scan.range_min", "scan.range_max",
                             "scan.intensities", F.posexplode("scan.ranges").alias("i", "r"))
    returns = returns.where(finite(F.col("r")) & F.col("r").between(F.col("range_min"), F.col("range_max")))
    towards = F.radians("track") - (F.col("angle_min").cast("double") + F.col("i") * F.col("angle_increment").cast("double"))
    metres, brightness = F.col("r").cast("double"), F.get("intensities", F.col("i")).cast("double")
    points = returns.select(
        *key, (F.col("latitude") + F.degrees(metres * F.cos(towards) / EARTH_RADIUS_M)).alias("lat"),
        (F.col("longitude") + F.degrees(metres * F.sin(towards) / (EARTH_RADIUS_M * F.cos(F.radians("latitude"))))).alias("lon"),
        F.when(finite(brightness), brightness).alias("brightness")).where((F.abs("lat") <= 90) & (F.abs("lon") <= 180))
    cell = [F.floor(F.col(c) * F.lit(float(SCAN_CELLS_PER_DEGREE))).cast("bigint").alias(f"cell_{c}") for c in ("lat", "lon")]
    per_scan = points.groupBy(*cell, *key).agg(F.count(F.lit(1)).alias("_n"), F.sum("brightness").alias("_sum"), F.count("brightness").alias("_lit"))
    return per_scan.groupBy("cell_lat", "cell_lon").agg(
        F.sum("_n").alias("point_count"), F.count(F.lit(1)).alias("scan_count"),
        F.when(F.sum("_lit") > 0, F.sum("_sum") / F.sum("_lit")).alias("mean_intensity"))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

def _latest_state_sql(k: int, topic: str, values: dict[str, str]) -> str:
    return f"""s{k} AS (SELECT i.bag_file_name, i.t, arg_max({{{', '.join(f"'{n}': m.{c}" for n, c in values.items())}}}, {{'t': m.record_time_ns, 'i': m.msg_index}}) AS v
  FROM i JOIN m ON m.bag_file_name = i.bag_file_name AND m.topic = '{topic}' AND m.record_time_ns < i.t + {INTERVAL_NS}
    AND m.record_time_ns >= i.t + {INTERVAL_NS - STATE_NS} GROUP BY ALL)"""


SENSOR_TIMELINE_SQL = f"""WITH m AS (SELECT * FROM bag_messages WHERE topic IN ({', '.join(f"'{t}'" for t in STATES)})),
i AS (SELECT DISTINCT bag_file_name, record_time_ns // {INTERVAL_NS} * {INTERVAL_NS} AS t FROM m),
{', '.join(_latest_state_sql(k, t, v) for k, (t, v) in enumerate(STATES.items()))}
SELECT i.bag_file_name, i.t AS interval_start_ns, {', '.join(f's{k}.v.{n} AS {n}' for k, v in enumerate(STATES.values()) for n in v)}
FROM i {' '.join(f'LEFT JOIN s{k} ON s{k}.bag_file_name = i.bag_file_name AND s{k}.t = i.t' for k in range(len(STATES)))}"""

_PARTNER_SQL = """(SELECT f.bag_file_name, f.msg_index, arg_max({{'lat': p.lat, 'lon': p.lon, 'alt': p.alt}}, {{'t': p.t, 'i': p.msg_index}}) AS p
  FROM g f JOIN g p ON f.topic = '{front}' AND p.topic = '{topic}' AND p.bag_file_name = f.bag_file_name AND p.t BETWEEN f.t - {tolerance} AND f.t GROUP BY ALL)"""

ANTENNA_ATTITUDE_SQL = f"""WITH g AS (SELECT DISTINCT bag_file_name, msg_index, topic, record_time_ns AS t, gga.Latitude AS lat, gga.Longitude AS lon, gga.Altitude AS alt
  FROM bag_messages WHERE topic LIKE '/GPS_SparkFun_%_GGA' AND isfinite(gga.Latitude) AND isfinite(gga.Longitude) AND isfinite(gga.Altitude)),
l AS {_PARTNER_SQL.format(front=FRONT_GGA, topic=REAR_LEFT_GGA, tolerance=POSE_TOLERANCE_NS)},
r AS {_PARTNER_SQL.format(front=FRONT_GGA, topic=REAR_RIGHT_GGA, tolerance=POSE_TOLERANCE_NS)},
d AS (SELECT g.bag_file_name, g.msg_index, {EARTH_RADIUS_M} * radians((g.lat - l.p.lat + (g.lat - r.p.lat)) / 2) AS n,
  {EARTH_RADIUS_M} * radians((g.lon - l.p.lon + (g.lon - r.p.lon)) / 2) * cos(radians(g.lat)) AS e, (g.alt - l.p.alt + (g.alt - r.p.alt)) / 2 AS u,
  {EARTH_RADIUS_M} * radians(l.p.lat - g.lat - (r.p.lat - g.lat)) AS n2, {EARTH_RADIUS_M} * radians(l.p.lon - g.lon - (r.p.lon - g.lon)) * cos(radians(g.lat)) AS e2, l.p.alt - r.p.alt AS u2
  FROM g LEFT JOIN l USING (bag_file_name, msg_index) LEFT JOIN r USING (bag_file_name, msg_index) WHERE g.topic = '{FRONT_GGA}')
SELECT bag_file_name, msg_index, CASE WHEN n2 <> 0 OR e2 <> 0 THEN degrees(atan2(u2, sqrt(n2 * n2 + e2 * e2))) END AS roll,
  CASE WHEN n <> 0 OR e <> 0 THEN degrees(atan2(u, sqrt(n * n + e * e))) END AS pitch,
  CASE WHEN n <> 0 OR e <> 0 THEN degrees(atan2(e, n)) + CASE WHEN atan2(e, n) < 0 THEN 360 ELSE 0 END END AS yaw FROM d"""

MAPPED_ROAD_SQL = f"""WITH trip AS (SELECT b, min(trip_id) AS trip_id FROM (SELECT trip_id, unnest(bag_file_names) AS b FROM trips) GROUP BY b),
f AS (SELECT DISTINCT bag_file_name, msg_index, record_time_ns AS t, gga.Latitude AS lat, gga.Longitude AS lon, gga.Altitude AS alt FROM bag_messages
  WHERE topic = '{FRONT_GGA}' AND abs(gga.Latitude) <= 90 AND abs(gga.Longitude) <= 180 AND isfinite(gga.Altitude)),
c AS (SELECT CAST(floor(lat * 10000) AS BIGINT) AS cell_lat, CAST(floor(lon * 10000) AS BIGINT) AS cell_lon, t, alt,
  coalesce('trip ' || trip_id, 'bag ' || bag_file_name) AS drive FROM f LEFT JOIN trip ON b = bag_file_name),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY cell_lat, cell_lon, drive ORDER BY t) <= {PASS_GAP_NS} THEN 0 ELSE 1 END AS begins FROM c),
p AS (SELECT *, sum(begins) OVER (PARTITION BY cell_lat, cell_lon, drive ORDER BY t, begins DESC ROWS UNBOUNDED PRECEDING) AS pass FROM g),
q AS (SELECT cell_lat, cell_lon, drive, pass, count(*) AS n, avg(alt) AS mean, max(t) AS t FROM p GROUP BY ALL)
SELECT cell_lat, cell_lon, CAST(sum(n) AS BIGINT) AS fix_count, count(DISTINCT drive) AS drive_count, count(*) AS pass_count,
  make_timestamp(max(t) // 1000) AS last_mapped, max(mean) - min(mean) AS height_spread_m FROM q GROUP BY ALL"""
