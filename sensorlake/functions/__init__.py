"""Scalar column expressions: times, names and paths, arrays, geography.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark SQL functions, so it runs JVM-side inside whole-stage codegen.
"""
from sensorlake.functions.geo import geo_point, haversine_m, point_wkt
from sensorlake.functions.names import (
    bag_stem,
    export_path,
    flattened_topic_file,
    is_bag_file,
    is_camera_recording,
    strip_quotes,
    topic_from_path,
    topic_stem,
)
from sensorlake.functions.times import (
    gps_time,
    ns_to_timestamp,
    publish_time,
    record_time_seconds,
    stamp_to_timestamp_ntz,
)

__all__ = [
     "geo_point", "haversine_m", "point_wkt",
    "bag_stem", "export_path", "flattened_topic_file", "is_bag_file", "is_camera_recording",
    "strip_quotes", "topic_from_path", "topic_stem", "gps_time", "ns_to_timestamp",
    "publish_time", "record_time_seconds", "stamp_to_timestamp_ntz",
]
