"""Trip jobs: the equipment a trip drove with, its record after the drive, and the trip catalog's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.names import strip_quotes
from sensorlake.functions.times import ns_to_timestamp
from sensorlake.operators import quality as Q
from sensorlake.operators.keys import assign_row_ids
from sensorlake.operators.tracks import finite, path_length
from sensorlake.plans.catalog import FRONT_GGA, GGA_TOPICS, trip_recordings
from sensorlake.session import new_work_dir
from sensorlake.sinks.tables import staged
from sensorlake.sources.tables import all_envelopes, distinct_envelopes, distinct_messages, read_table

FRONT_VTG = "/GPS_SparkFun_Front_VTG"


def trip_equipment(spark: SparkSession, root: str) -> DataFrame:
    """The configuration each trip drove with: its equipment and how many messages each unit delivered on the trip.

    A trip without a configuration, or with one that has no entries, keeps one row without equipment.
    """
    trips = read_table(spark, root, "trips")
    entries = read_table(spark, root, "configuration_parts").select("config_id", "parameter_set", "sensor_id").distinct()
    units = read_table(spark, root, "equipment").select(
        "sensor_id", "sensor_type", "make", "serial_number", "purchase_date", "installation_date", "mount_location", "calibration", "topic")
    per_recording = distinct_envelopes(spark, root).groupBy("bag_file_name", "topic").agg(F.count(F.lit(1)).alias("_n"))
    delivered = trip_recordings(trips).join(per_recording, "bag_file_name").groupBy("trip_id", "topic").agg(F.sum("_n").alias("_n"))
    out = (trips.select("trip_id").join(read_table(spark, root, "trip_configurations").select("trip_id", "config_id"), "trip_id", "left")
           .join(entries, "config_id", "left").join(units, "sensor_id", "left").join(delivered, ["trip_id", "topic"], "left"))
    count = F.when(F.col("topic").isNotNull(), F.coalesce("_n", F.lit(0)))
    return out.select("trip_id", "config_id", "parameter_set", "sensor_id", "sensor_type", "make", "serial_number", "purchase_date",
                      "installation_date", "mount_location", "calibration", count.alias("message_count"))


def post_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Per trip: number, start and end of its recordings, distance driven, mean speed and base stations received.

    Distance and speed come from the front antenna; the sensor messages count once however often they are repeated.
    """
    trips = read_table(spark, root, "trips")
    pairs = trip_recordings(trips)
    spans = all_envelopes(spark, root).groupBy("bag_file_name").agg(F.min("record_time_ns").alias("_a"), F.max("record_time_ns").alias("_b"))
    times = pairs.join(spans, "bag_file_name", "left").groupBy("trip_id").agg(
        F.count(F.lit(1)).cast("int").alias("_bags"), ns_to_timestamp(F.min("_a")).alias("trip_start_time"),
        ns_to_timestamp(F.max("_b")).alias("trip_end_time"))

    messages = read_table(spark, root, "bag_messages")
    fixes = messages.where(F.col("topic") == FRONT_GGA).select(
        "bag_file_name", "msg_index", "record_time_ns", F.col("gga.Latitude").alias("latitude"), F.col("gga.Longitude").alias("longitude"))
    fixes = distinct_messages(fixes.where(finite(F.col("latitude")) & finite(F.col("longitude"))), *fixes.columns)
    driven = path_length(fixes.join(pairs, "bag_file_name"), "trip_id", "record_time_ns", ["bag_file_name", "msg_index"])

    speeds = messages.where(F.col("topic") == FRONT_VTG).select("bag_file_name", "msg_index", F.col("vtg.SpdOverGrndKmph").cast("double").alias("_v"))
    speeds = distinct_messages(speeds.where(finite(F.col("_v"))), "_v").groupBy("bag_file_name").agg(
        F.sum("_v").alias("_v"), F.count(F.lit(1)).alias("_n"))
    speeds = pairs.join(speeds, "bag_file_name").groupBy("trip_id").agg((F.sum("_v") / F.sum("_n")).alias("mean_speed_kmph"))

    names = messages.where(F.col("topic").isin(GGA_TOPICS)).select("bag_file_name", strip_quotes("gga.BaseStationID").alias("_name"))
    received = pairs.join(names.where(F.col("_name").isNotNull()).distinct(), "bag_file_name").groupBy("trip_id").agg(
        F.sort_array(F.collect_set("_name")).alias("_stations"))

    out = trips.select("trip_id")
    for part in (times, driven, speeds, received):
        out = out.join(part, "trip_id", "left")
    return out.select("trip_id", F.coalesce("_bags", F.lit(0)).alias("num_of_bag_files"), "trip_start_time", "trip_end_time", "distance_m",
                      "mean_speed_kmph", F.coalesce("_stations", F.array().cast("array<string>")).alias("stations_received"))


# Longest texts that the catalog's tables store, in characters.
TRIP_NAME_LENGTH = MEMBER_NAME_LENGTH = 50
STATION_NAME_LENGTH = 20
CONDITION_LENGTHS = {"time_of_day": 10, "weather_condition": 10, "traffic_level": 15, "road_work_level": 15, "weather_notes": 50}


def _rules(required: list[str], lengths: dict[str, int]) -> list[tuple[str, F.Column]]:
    return ([(f"not_null:{c}", F.col(c).isNull()) for c in required]
            + [(f"length:{c}", Q.trimmed_length(c) > n) for c, n in lengths.items()])


def _first_of(keys: list[str]) -> F.Column:
    """True on the sound row with the least ``trip_id`` of its key; rows with broken rules do not compete."""
    return F.row_number().over(Window.partitionBy(*keys, F.size("rules") == 0).orderBy("trip_id")) == 1


def load_trip_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the catalog's trips, members, base stations, visits and conditions below ``out``; report what each trip stored.

    Rows that break a rule go to ``quarantine`` with its name.  A rejected trip takes all it holds with it, and a
    rejected base station its visits.  Trips on the same date and time of day share the conditions of the first.
    """
    out = out or new_work_dir(spark, "trip-catalog")
    work = new_work_dir(spark, "trip-catalog-work")
    source = read_table(spark, root, "trips")

    trips = source.select("trip_id", "trip_name", "trip_date")
    trips = trips.withColumn("rules", Q.broken_rules(_rules(["trip_name", "trip_date"], {"trip_name": TRIP_NAME_LENGTH})))
    repeated = (F.size("rules") == 0) & ~_first_of(["trip_name"])
    trips = trips.withColumn("rules", F.when(repeated, F.array(F.lit("unique:trip_name"))).otherwise(F.col("rules")))
    trips = staged(trips, f"{work}/trips")
    lost = trips.where(F.size("rules") > 0).select("trip_id", F.lit(True).alias("trip_lost"))
    of_lost_trip = [("foreign_key:trip_id", F.col("trip_lost"))]

    needed = ["base_station_name", "latitude", "longitude", "altitude", "latitude_std_dev", "longitude_std_dev", "altitude_std_dev", "date_added"]
    stations = read_table(spark, root, "base_stations").select(*needed)
    stations = staged(stations.withColumn("rules", Q.broken_rules(_rules(needed, {"base_station_name": STATION_NAME_LENGTH}))), f"{work}/stations")
    by_name = Window.orderBy("base_station_name")
    stored_stations = staged(stations.where(F.size("rules") == 0).select(F.row_number().over(by_name).alias("id"), *needed), f"{out}/base_station_parameters")

    # The greatest of several answers is true if one is, and NULL only if all are.
    members = source.select("trip_id", F.explode("crew").alias("m")).groupBy(
        "trip_id", F.col("m.first_name").alias("first_name"), F.col("m.last_name").alias("last_name")).agg(F.max("m.drove").alias("drove"))
    names = ["first_name", "last_name"]
    rules = _rules([*names, "drove"], dict.fromkeys(names, MEMBER_NAME_LENGTH)) + of_lost_trip
    members = staged(members.join(lost, "trip_id", "left").withColumn("rules", Q.broken_rules(rules)), f"{work}/members")

    visits = [source.select("trip_id", F.explode(c).alias("base_station_name"), F.lit(planned).alias("was_pre_trip")).distinct()
              for c, planned in (("stations_planned", True), ("stations_visited", False))]
    known = stored_stations.select("base_station_name", F.col("id").alias("base_station_id"))
    visits = visits[0].unionByName(visits[1]).join(known, "base_station_name", "left").join(lost, "trip_id", "left")
    rules = [("foreign_key:base_station_id", F.col("base_station_id").isNull())] + of_lost_trip
    visits = staged(visits.withColumn("rules", Q.broken_rules(rules)), f"{work}/visits")

    facts = ["time_of_day", "weather_condition", "had_extreme_weather", "road_wet", "traffic_level", "road_work_level"]
    conditions = source.select("trip_id", F.col("trip_date").alias("condition_date"), *[F.col(f"conditions.{c}").alias(c) for c in [*facts, "weather_notes"]])
    conditions = conditions.join(lost, "trip_id", "left").withColumn("rules", Q.broken_rules(_rules(["condition_date", *facts], CONDITION_LENGTHS) + of_lost_trip))
    status = F.when(F.size("rules") > 0, "rejected").when(_first_of(["condition_date", "time_of_day"]), "loaded").otherwise("shared")
    conditions = staged(conditions.withColumn("conditions_status", status), f"{work}/conditions")

    # Trips are numbered by trip_id, the rows they hold by trip_id and name.
    sound = F.size("rules") == 0
    trip_ids = staged(assign_row_ids(trips.where(sound).withColumn("_nth", F.lit(0)), "trip_id", "_nth").select(
        "id", "trip_name", "trip_date", F.col("trip_id").alias("source_trip_id")), f"{out}/trips")
    link = trip_ids.select(F.col("source_trip_id").alias("trip_id"), F.col("id").alias("_trip"))

    def store(rows: DataFrame, table: str, order: list[str], *columns: str) -> None:
        placed = rows.where(sound).withColumn("_nth", F.row_number().over(Window.partitionBy("trip_id").orderBy(*order)))
        linked = assign_row_ids(placed, "trip_id", "_nth").join(link, "trip_id").drop("trip_id").withColumnRenamed("_trip", "trip_id")
        linked.select("id", *columns).write.parquet(f"{out}/{table}")

    store(members, "trip_members", names, "trip_id", *names, "drove")
    store(visits, "trip_base_stations", ["was_pre_trip", "base_station_id"], "trip_id", "base_station_id", "was_pre_trip")
    store(conditions.where(F.col("conditions_status") == "loaded"), "conditions", ["condition_date"], "condition_date", *facts, "weather_notes")
    rejected = None
    for table, rows in (("trips", trips), ("base_station_parameters", stations), ("trip_members", members), ("trip_base_stations", visits), ("conditions", conditions)):
        values = [c for c in rows.columns if c not in ("rules", "trip_lost", "conditions_status")]
        part = rows.where(~sound).select(F.lit(table).alias("table_name"), "rules", F.to_json(F.struct(*values)).alias("row"))
        rejected = part if rejected is None else rejected.unionByName(part)
    rejected.write.parquet(f"{out}/quarantine")

    def count(condition: F.Column, name: str) -> F.Column:
        return F.count_if(condition).cast("int").alias(name)

    planned = F.col("was_pre_trip")
    by_trip = (members.groupBy("trip_id").agg(count(sound, "members_loaded"), count(~sound, "members_rejected")),
               visits.groupBy("trip_id").agg(count(sound & planned, "planned_loaded"), count(sound & ~planned, "visited_loaded"), count(~sound, "stations_rejected")))
    report = trips.select("trip_id", sound.alias("trip_loaded"))
    for part in by_trip:
        report = report.join(part, "trip_id", "left")
    report = report.fillna(0).join(conditions.select("trip_id", "conditions_status"), "trip_id")
    return report.select("trip_id", "trip_loaded", "members_loaded", "members_rejected", "planned_loaded", "visited_loaded", "stations_rejected", "conditions_status")


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

_TRIP_BAGS_SQL = "SELECT DISTINCT trip_id, bag_file_name FROM (SELECT trip_id, unnest(bag_file_names) AS bag_file_name FROM trips) b WHERE bag_file_name IS NOT NULL"

TRIP_EQUIPMENT_SQL = f"""WITH p AS ({_TRIP_BAGS_SQL}),
n AS (SELECT bag_file_name, topic, count(*) AS n FROM (
  SELECT DISTINCT bag_file_name, msg_index, topic, 'b' AS t FROM bag_messages
  UNION ALL SELECT DISTINCT bag_file_name, msg_index, topic, 'p' FROM payload_messages) m GROUP BY ALL),
d AS (SELECT trip_id, topic, sum(n) AS n FROM p JOIN n USING (bag_file_name) GROUP BY ALL),
e AS (SELECT DISTINCT config_id, parameter_set, sensor_id FROM configuration_parts)
SELECT t.trip_id, c.config_id, e.parameter_set, e.sensor_id, q.sensor_type, q.make, q.serial_number, q.purchase_date, q.installation_date,
  q.mount_location, q.calibration, CASE WHEN q.topic IS NOT NULL THEN CAST(coalesce(d.n, 0) AS BIGINT) END AS message_count
FROM trips t LEFT JOIN trip_configurations c USING (trip_id) LEFT JOIN e ON e.config_id = c.config_id
LEFT JOIN equipment q ON q.sensor_id = e.sensor_id LEFT JOIN d ON d.trip_id = t.trip_id AND d.topic = q.topic"""

AFTER_TRIP_SQL = f"""WITH p AS ({_TRIP_BAGS_SQL}),
s AS (SELECT trip_id, count(DISTINCT bag_file_name) AS bags, min(t) AS a, max(t) AS b FROM p LEFT JOIN (
  SELECT bag_file_name, record_time_ns AS t FROM bag_messages UNION ALL SELECT bag_file_name, record_time_ns FROM payload_messages) m
  USING (bag_file_name) GROUP BY trip_id),
m AS (SELECT p.trip_id, b.* FROM p JOIN (SELECT * FROM bag_messages QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1) b
  USING (bag_file_name)),
f AS (SELECT trip_id, radians(gga.Latitude) AS la, radians(gga.Longitude) AS lo, lag(la) OVER w AS la0, lag(lo) OVER w AS lo0 FROM m
  WHERE topic = '{FRONT_GGA}' AND isfinite(gga.Latitude) AND isfinite(gga.Longitude)
  WINDOW w AS (PARTITION BY trip_id ORDER BY record_time_ns, bag_file_name, msg_index)),
d AS (SELECT trip_id, coalesce(sum(2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((la - la0) / 2), 2)
  + cos(la) * cos(la0) * pow(sin((lo - lo0) / 2), 2))))) FILTER (la0 IS NOT NULL), 0) AS distance_m FROM f GROUP BY trip_id),
v AS (SELECT trip_id, avg(CAST(vtg.SpdOverGrndKmph AS DOUBLE)) AS v FROM m WHERE topic = '{FRONT_VTG}' AND isfinite(vtg.SpdOverGrndKmph) GROUP BY trip_id),
r AS (SELECT trip_id, list_sort(list(DISTINCT trim(gga.BaseStationID, '"'))) AS names FROM m
  WHERE topic IN ({", ".join(f"'{t}'" for t in GGA_TOPICS)}) AND gga.BaseStationID IS NOT NULL GROUP BY trip_id)
SELECT t.trip_id, CAST(coalesce(s.bags, 0) AS INTEGER) AS num_of_bag_files,
  make_timestamp(s.a // 1000) AS trip_start_time, make_timestamp(s.b // 1000) AS trip_end_time,
  d.distance_m, v.v AS mean_speed_kmph, coalesce(r.names, []) AS stations_received
FROM trips t LEFT JOIN s USING (trip_id) LEFT JOIN d USING (trip_id) LEFT JOIN v USING (trip_id) LEFT JOIN r USING (trip_id)"""
