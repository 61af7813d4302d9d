"""Typed table definitions of the schema families, created and dropped through Spark SQL.

The ``raw`` family (the conformed sensor tables and their two dimensions)
is derived from the topic registry.  The ``catalog``, ``lidar`` and ``camera``
families list their columns below, typed as the library stores them (doubles
for epoch times and coordinates, ``bigint`` for file sizes).  Tables are
Parquet, created below a caller-given location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from sensorlake.specs import REGISTERED, TIME_COLUMNS

_TIME_TYPES = {"ros_seconds": "bigint", "ros_nanoseconds": "bigint", "ros_publish_time": "double",
               "ros_record_time": "double"}


def raw_family() -> dict[str, list[tuple[str, str]]]:
    tables = {
        "base_station_messages": [("id", "int"), ("base_station_name", "string"),
                                  ("base_station_message", "string"), ("base_station_message_timestamp", "timestamp_ntz")],
        "bag_files": [("id", "int"), ("bag_file_name", "string")],
    }
    for s in REGISTERED:
        types = {"id": "bigint", "bag_files_id": "int", "base_station_messages_id": "int", "gpstime": "double",
                 **_TIME_TYPES, **{f.column: f.dtype for f in s.fields}}
        tables[s.table] = [(c, types[c]) for c in s.stored_columns]
    for vendor in ("velodyne", "ouster"):
        tables[f"{vendor}_lidar"] = [("id", "bigint"), ("bag_files_id", "int"), (f"{vendor}_lidar_hash_tag", "string"),
                                     (f"{vendor}_lidar_location", "string"), (f"{vendor}_lidar_file_size", "bigint"),
                                     (f"{vendor}_lidar_file_time", "double")] + [(c, _TIME_TYPES[c]) for c in TIME_COLUMNS]
    return tables


# Trip and equipment catalog, in declared column order.
CATALOG_FAMILY = {
    "trips": [("id", "int"), ("trip_name", "string"), ("trip_date", "date"), ("date_added_to_db", "timestamp_ntz")],
    "trip_members": [("id", "int"), ("trip_id", "int"), ("first_name", "string"), ("last_name", "string"),
                     ("drove", "boolean"), ("date_added_to_db", "timestamp_ntz")],
    "base_station_parameters": [("id", "int"), ("base_station_name", "string"), ("latitude", "double"),
                                ("longitude", "double"), ("altitude", "double"), ("latitude_std_dev", "double"),
                                ("longitude_std_dev", "double"), ("altitude_std_dev", "double"),
                                ("date_added_to_db", "timestamp_ntz")],
    "trip_base_stations": [("id", "int"), ("trip_id", "int"), ("base_station_id", "int"), ("was_pre_trip", "boolean")],
    "conditions": [("id", "int"), ("condition_date", "date"), ("time_of_day", "string"),
                   ("weather_condition", "string"), ("had_extreme_weather", "boolean"), ("road_wet", "boolean"),
                   ("traffic_level", "string"), ("road_work_level", "string"), ("weather_notes", "string")],
    "purchasing_parameters": [("id", "int"), ("product_name", "string"), ("make", "string"), ("model", "string"),
                              ("product_year", "int"), ("vendor", "string"), ("purchase_date", "date"),
                              ("serial_number", "string"), ("property_tag_number", "string")],
    "installation_parameters": [("id", "int"), ("installation_date", "date"), ("mapping_van_location", "string"),
                                ("orientation", "string"), ("calibration", "string"), ("installation_notes", "string"),
                                ("date_added_to_db", "timestamp_ntz")],
    "bag_files": [("id", "int"), ("trip_id", "int"), ("bag_file_name", "string"), ("bag_file_size", "bigint"),
                  ("bag_file_path", "string"), ("time_started", "timestamp"), ("time_ended", "timestamp"),
                  ("parsed", "boolean"), ("date_added_to_db", "timestamp_ntz")],
}

# Stand-alone LiDAR and camera schemas (scan and frame indexes).
LIDAR_FAMILY = {
    "lidar2d": [("id", "bigint"), ("bag_files_id", "int"), ("sensors_id", "int"), ("scan_time", "float"),
                ("ranges", "string"), ("intensities", "string"), ("latitude", "double"), ("longitude", "double"),
                ("altitude", "double"), ("seconds", "bigint"), ("nanoseconds", "bigint"), ("time", "double"),
                ("timestamp", "timestamp_ntz")],
    "lidar3d": [("id", "bigint"), ("bag_files_id", "int"), ("sensors_id", "int"), ("hash_tag", "string"),
                ("seq", "bigint"), ("seconds", "bigint"), ("nanoseconds", "bigint"), ("time", "double"),
                ("file_name", "string")],
}
CAMERA_FAMILY = {
    "camera": [("id", "bigint"), ("bag_files_id", "int"), ("sensors_id", "int"), ("file_name", "string"),
               ("latitude", "double"), ("longitude", "double"), ("altitude", "double"), ("seconds", "bigint"),
               ("nanoseconds", "bigint"), ("time", "double"), ("timestamp", "timestamp_ntz")],
}


def families() -> dict[str, dict[str, list[tuple[str, str]]]]:
    return {"raw": raw_family(), "catalog": CATALOG_FAMILY, "lidar": LIDAR_FAMILY, "camera": CAMERA_FAMILY}


def namespace(family: str, suffix: str) -> str:
    return f"sensorlake_{family}_{suffix}"


def create_tables(spark: SparkSession, location: str, suffix: str | None = None) -> dict[str, str]:
    """Create every family's tables if absent; returns ``family -> namespace``."""
    suffix = suffix or uuid.uuid4().hex[:8]
    out = {}
    for family, tables in families().items():
        ns = namespace(family, suffix)
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns} LOCATION '{location.rstrip('/')}/{family}'")
        for table, cols in tables.items():
            body = ", ".join(f"`{c}` {t}" for c, t in cols)
            part = " PARTITIONED BY (bag_files_id)" if any(c == "bag_files_id" for c, _ in cols) else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.{table} ({body}) USING parquet{part}")
        out[family] = ns
    return out


def drop_tables(spark: SparkSession, namespaces: dict[str, str]) -> None:
    """Drop every family's tables if present, then their namespaces."""
    for family, ns in namespaces.items():
        for table in families()[family]:
            spark.sql(f"DROP TABLE IF EXISTS {ns}.{table}")
        spark.sql(f"DROP NAMESPACE IF EXISTS {ns}")
