"""Integrity checks over the conformed tables, the catalog and the listing.

Each check returns violations as rows; ``validated_load`` combines the
row-level rules into one array per message and splits valid from rejected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.names import strip_quotes
from sensorlake.operators import quality as Q
from sensorlake.operators.conform import conform_all, stage_registered, table_name_of
from sensorlake.operators.payloads import lidar_hashes
from sensorlake.plans.conformed import frozen, recordings, stations
from sensorlake.session import new_work_dir
from sensorlake.sinks.tables import append_partitioned, read_stored, staged
from sensorlake.sources.tables import distinct_messages, read_table
from sensorlake.specs import KINDS, LIDAR_TABLES, specs_of_kind

GGA_TOPICS = [s.topic for s in specs_of_kind("gga")]


def conformed_kinds(spark: SparkSession, root: str, keep_station: bool = False) -> dict[str, DataFrame]:
    return conform_all(read_table(spark, root, "bag_messages"), recordings(spark, root), stations(spark, root),
                       keep_station)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Every NULL in a required column of the twelve conformed sensor tables."""
    kinds = conformed_kinds(spark, root)
    out = None
    for kind in KINDS:
        spec = specs_of_kind(kind)[0]
        v = Q.not_null_violations(kinds[kind], spec, table_name_of(spec))
        out = v if out is None else out.unionByName(v)
    return out


def check_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Strings longer than their declared column length, trailing spaces ignored."""
    bm = read_table(spark, root, "bag_messages")
    enc = bm.where(F.col("topic") == "/parseEncoder").select(F.col("encoder.mode").alias("v"))
    trg = bm.where(F.col("topic") == "/parseTrigger").select(F.col("trigger.mode").alias("v"))
    gga = bm.where(F.col("topic").isin(GGA_TOPICS)).select(strip_quotes("gga.BaseStationID").alias("v"))
    listing = read_table(spark, root, "bag_listing").where(F.col("file_name").endswith(".bag"))
    eq = read_table(spark, root, "equipment")
    parts = [Q.length_violations(enc, "encoder", "encoder_mode", "v", 50),
             Q.length_violations(trg, "trigger", "trigger_mode", "v", 50),
             Q.length_violations(gga, "base_station_messages", "base_station_name", "v", Q.STATION_NAME_LENGTH),
             Q.length_violations(listing, "bag_files", "bag_file_name", "file_name", Q.BAG_NAME_LENGTH)]
    for topic, table in LIDAR_TABLES:
        loc = eq.where(F.col("topic") == topic)
        parts.append(Q.length_violations(loc, table, f"{table}_location", "mount_location",
                                         Q.LIDAR_LOCATION_LENGTH))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    """Station names on fixes unknown to the catalog, and trip conditions outside the vocabularies."""
    bm = read_table(spark, root, "bag_messages").where(F.col("topic").isin(GGA_TOPICS))
    fixes = distinct_messages(bm.select("bag_file_name", "msg_index",
                                        strip_quotes("gga.BaseStationID").alias("base_station_name")),
                              "base_station_name").where(F.col("base_station_name").isNotNull())
    flagged = Q.with_station_known(fixes, read_table(spark, root, "base_stations"))
    bad = (flagged.where(~F.col("_station_known")).groupBy(F.col("base_station_name").alias("value"))
           .agg(F.count(F.lit(1)).alias("row_count"))
           .select(F.lit("gga").alias("table_name"), F.lit("base_station_name").alias("column_name"),
                   "value", "row_count"))
    return bad.unionByName(Q.vocabulary_violations(read_table(spark, root, "trips")))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row where a table declares a unique key."""
    eq = read_table(spark, root, "equipment")
    trips = read_table(spark, root, "trips")
    bs = read_table(spark, root, "base_stations")
    parts = [Q.duplicate_keys(eq, "equipment", "serial_number"),
             Q.duplicate_keys(eq, "equipment", "property_tag"),
             Q.duplicate_keys(trips, "trips", "trip_name"),
             Q.duplicate_keys(trips, "trips", "trip_id"),
             Q.duplicate_keys(bs, "base_stations", "base_station_name")]
    hashes = lidar_hashes(read_table(spark, root, "payload_messages"))
    for _, table in LIDAR_TABLES:
        parts.append(Q.duplicate_keys(hashes.where(F.col("table_name") == table), table, "hash_tag"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child key values with no parent row, for recordings and station names."""
    trips = read_table(spark, root, "trips")
    listing = read_table(spark, root, "bag_listing")
    bs = read_table(spark, root, "base_stations")
    parts = []
    for col in ("bag_file_names",):
        child = trips.select("trip_id", F.explode(col).alias("k"))
        parts.append(Q.orphans(child, f"trips.{col}", "k", listing, "file_name", count_col="trip_id"))
    for table in ("bag_messages", "payload_messages"):
        child = read_table(spark, root, table).select(F.col("bag_file_name").alias("k"))
        parts.append(Q.orphans(child, f"{table}.bag_file_name", "k", listing, "file_name"))
    for col in ("stations_planned", "stations_visited"):
        child = trips.select("trip_id", F.explode(col).alias("k"))
        parts.append(Q.orphans(child, f"trips.{col}", "k", bs, "base_station_name", count_col="trip_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_checked(kinds: dict[str, DataFrame], base_stations: DataFrame | None,
                 with_domain: bool) -> dict[str, DataFrame]:
    """Each kind's conformed rows with ``table_name`` and the sorted array ``rules`` they break."""
    out = {}
    for kind, df in kinds.items():
        spec = specs_of_kind(kind)[0]
        rules = Q.not_null_rules(spec) + Q.length_rules(spec)
        if with_domain and spec.station:
            df = Q.with_station_known(df, base_stations)
            rules += Q.domain_rules(spec)
        out[kind] = df.withColumn("table_name", table_name_of(spec)).withColumn("rules", Q.broken_rules(rules))
    return out


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` rows of a rule-checked frame."""
    broken = F.size("rules") > 0
    return checked.where(~broken), checked.where(broken)


def validate(spark: SparkSession, root: str, with_domain: bool = True,
             base: DataFrame | None = None) -> dict[str, DataFrame]:
    """Conformed rows of every kind with the rules each breaks (one deduplication shared by all kinds)."""
    kinds = conform_all(read_table(spark, root, "bag_messages"), frozen(recordings(spark, root)),
                        frozen(stations(spark, root)), keep_station=True, base=base)
    return rule_checked(kinds, read_table(spark, root, "base_stations"), with_domain)


def rejected_rows(checked: dict[str, DataFrame]) -> DataFrame:
    out = None
    for df in checked.values():
        r = df.where(F.size("rules") > 0).select("bag_file_name", "msg_index", "table_name", "rules")
        out = r if out is None else out.unionByName(r)
    return out


def stage_checked(checked: dict[str, DataFrame], folder: str) -> None:
    """Write every checked row once, partitioned by ``valid``, ``table_name`` and ``bag_files_id``.

    ``<folder>/valid=true/table_name=<t>`` then holds the rows to load into
    table ``t``; ``<folder>/valid=false`` is the quarantine, rules included.
    """
    for kind, df in checked.items():
        spec = specs_of_kind(kind)[0]
        cols = ["bag_file_name", "msg_index"] + [c for c in spec.stored_columns if c != "id"]
        if spec.station:
            cols.append("base_station_name")
        rows = df.select(*cols, "rules", "table_name", (F.size("rules") == 0).alias("valid"))
        append_partitioned(rows, folder, ["valid", "table_name", "bag_files_id"])


def validated_load(spark: SparkSession, root: str, mode: str = "quarantine",
                   out: str | None = None) -> DataFrame:
    """Check every conformed row against the table rules; write valid rows, store rejected ones.

    Each message kind is written once, partitioned by ``valid``,
    ``table_name`` and ``bag_files_id``: ``<out>/valid=true/table_name=<t>``
    holds table ``t``'s rows and ``<out>/valid=false`` is the quarantine, rules
    included.  In ``strict`` mode the rules are counted first and nothing is
    written when any row is rejected.  Returns the rejected messages.
    """
    out = out or new_work_dir(spark, "validated-load")
    work = new_work_dir(spark, "validated-load-work")
    base = stage_registered(read_table(spark, root, "bag_messages"), f"{work}/messages")
    checked = validate(spark, root, base=base)
    if mode == "strict":
        stored = staged(rejected_rows(checked), f"{out}/rejected")
        if stored.limit(1).count() > 0:
            return stored
    stage_checked(checked, out)
    return (spark.read.option("mergeSchema", "true").parquet(out)
            .where(~F.col("valid")).select("bag_file_name", "msg_index", "table_name", "rules"))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

def _table_name_sql(spec) -> str:
    return f"'{spec.table}'" if spec.antenna is None else f"'gps_spark_fun_' || antenna || '_{spec.kind}'"


def _required_nulls_sql() -> str:
    from sensorlake.plans.conformed import conformed_sql
    parts = []
    for kind in KINDS:
        spec = specs_of_kind(kind)[0]
        flags = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in spec.required_columns)
        parts.append(f"""SELECT {_table_name_sql(spec)} AS table_name, bag_file_name, msg_index, 'not_null' AS rule,
  c AS column_name FROM (SELECT *, unnest([{flags}]) AS c FROM ({conformed_sql(kind)}) k) u WHERE c IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


REQUIRED_NULLS_SQL = _required_nulls_sql()

_GGA_LIST = ", ".join(f"'{t}'" for t in GGA_TOPICS)


def _overlong(table, column, source, limit) -> str:
    return f"""SELECT DISTINCT '{table}' AS table_name, '{column}' AS column_name, v AS value,
  CAST(length(rtrim(v, ' ')) AS INTEGER) AS length, {limit} AS max_length
FROM ({source}) s WHERE v IS NOT NULL AND length(rtrim(v, ' ')) > {limit}"""


OVERLONG_VALUES_SQL = "\nUNION ALL\n".join([
    _overlong("encoder", "encoder_mode",
              "SELECT struct_extract(encoder, 'mode') AS v FROM bag_messages WHERE topic = '/parseEncoder'", 50),
    _overlong("trigger", "trigger_mode",
              "SELECT struct_extract(trigger, 'mode') AS v FROM bag_messages WHERE topic = '/parseTrigger'", 50),
    _overlong("base_station_messages", "base_station_name",
              f"SELECT trim(struct_extract(gga, 'BaseStationID'), '\"') AS v FROM bag_messages WHERE topic IN ({_GGA_LIST})",
              50),
    _overlong("bag_files", "bag_file_name", "SELECT file_name AS v FROM bag_listing WHERE suffix(file_name, '.bag')", 50),
    _overlong("velodyne_lidar", "velodyne_lidar_location",
              "SELECT mount_location AS v FROM equipment WHERE topic = '/velodyne_packets'", 10),
    _overlong("ouster_lidar", "ouster_lidar_location",
              "SELECT mount_location AS v FROM equipment WHERE topic = '/ouster_packets'", 10),
])


def _vocabulary_sql() -> str:
    parts = []
    for col, allowed in Q.CONDITION_VOCABULARIES.items():
        vals = ", ".join(f"'{a}'" for a in allowed)
        parts.append(f"""SELECT 'trips' AS table_name, '{col}' AS column_name, struct_extract(conditions, '{col}') AS value,
  count(DISTINCT trip_id) AS row_count FROM trips
WHERE struct_extract(conditions, '{col}') IS NOT NULL AND struct_extract(conditions, '{col}') NOT IN ({vals})
GROUP BY 3""")
    return "\nUNION ALL\n".join(parts)


OUT_OF_DOMAIN_SQL = f"""SELECT 'gga' AS table_name, 'base_station_name' AS column_name, name AS value, count(*) AS row_count
FROM (SELECT trim(struct_extract(gga, 'BaseStationID'), '"') AS name FROM bag_messages WHERE topic IN ({_GGA_LIST})
  QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1) f
WHERE name IS NOT NULL AND lower(name) NOT IN (SELECT lower(base_station_name) FROM base_stations)
GROUP BY name
UNION ALL
{_vocabulary_sql()}"""


def _dups(table, column, source) -> str:
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(k AS VARCHAR) AS key_value,
  count(*) AS row_count FROM ({source}) s WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2"""


def _lidar_hash_source(topic) -> str:
    return f"""SELECT sha256(data) AS k FROM payload_messages WHERE topic = '{topic}' AND data IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1"""


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join([
    _dups("equipment", "serial_number", "SELECT serial_number AS k FROM equipment"),
    _dups("equipment", "property_tag", "SELECT property_tag AS k FROM equipment"),
    _dups("trips", "trip_name", "SELECT trip_name AS k FROM trips"),
    _dups("trips", "trip_id", "SELECT trip_id AS k FROM trips"),
    _dups("base_stations", "base_station_name", "SELECT base_station_name AS k FROM base_stations"),
    _dups("velodyne_lidar", "hash_tag", _lidar_hash_source("/velodyne_packets")),
    _dups("ouster_lidar", "hash_tag", _lidar_hash_source("/ouster_packets")),
])


def _orphans(child, source, parent) -> str:
    return f"""SELECT '{child}' AS child, k AS key_value, CAST(count(DISTINCT r) AS BIGINT) AS row_count
FROM ({source}) s WHERE k IS NOT NULL AND k NOT IN ({parent}) GROUP BY k"""


_LISTED = "SELECT file_name FROM bag_listing"
_STATIONS = "SELECT base_station_name FROM base_stations"

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join([
    _orphans("trips.bag_file_names", "SELECT trip_id AS r, unnest(bag_file_names) AS k FROM trips", _LISTED),
    _orphans("bag_messages.bag_file_name",
             "SELECT row_number() OVER () AS r, bag_file_name AS k FROM bag_messages", _LISTED),
    _orphans("payload_messages.bag_file_name",
             "SELECT row_number() OVER () AS r, bag_file_name AS k FROM payload_messages", _LISTED),
    _orphans("trips.stations_planned", "SELECT trip_id AS r, unnest(stations_planned) AS k FROM trips", _STATIONS),
    _orphans("trips.stations_visited", "SELECT trip_id AS r, unnest(stations_visited) AS k FROM trips", _STATIONS),
])


def _rejected_sql() -> str:
    from sensorlake.plans.conformed import conformed_sql
    parts = []
    for kind in KINDS:
        spec = specs_of_kind(kind)[0]
        flags = [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in spec.required_columns]
        flags += [f"CASE WHEN length(rtrim({c}, ' ')) > {n} THEN 'length:{c}' END" for c, n in spec.lengths]
        if spec.station:
            flags.append("CASE WHEN length(rtrim(base_station_name, ' ')) > 50 THEN 'length:base_station_name' END")
            flags.append("CASE WHEN base_station_name IS NOT NULL AND lower(base_station_name) NOT IN "
                         "(SELECT lower(base_station_name) FROM base_stations) THEN 'domain:base_station_name' END")
        rules = f"list_sort(list_distinct(list_filter([{', '.join(flags)}], lambda x: x IS NOT NULL)))"
        parts.append(f"""SELECT bag_file_name, msg_index, {_table_name_sql(spec)} AS table_name, {rules} AS rules
FROM ({conformed_sql(kind, keep_station=True)}) k""")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") r WHERE len(rules) > 0"


REJECTED_MESSAGES_SQL = _rejected_sql()
