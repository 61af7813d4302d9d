"""Topic and table registry.

Each registered sensor topic conforms to one stored table.  A ``TopicSpec``
names the decoded-message struct that carries the topic's fields, the field
to column map with the conformed Spark type of each column, and the table
rules (required columns, string length limits) that quality checks enforce.

The field names, table names and column names below are the public
interface of the sensor tables (the names recorded in the bags and the names
of the stored columns), so they are written out literally.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Antenna spelling in topic names and in table names, Front/RearLeft/RearRight.
ANTENNAS = (("Front", "front"), ("RearLeft", "rear_left"), ("RearRight", "rear_right"))

# The four time columns every conformed table ends with.
TIME_COLUMNS = ("ros_seconds", "ros_nanoseconds", "ros_publish_time", "ros_record_time")

# Time fields of the legacy per-topic CSV layout (record time in integer ns).
CSV_TIME_FIELDS = (("rosbagTimestamp", "bigint"), ("secs", "bigint"), ("nsecs", "bigint"))

# Topics whose CSV export is skipped by default; the first is a misspelling of
# the scanner topic kept on purpose, so scans are exported.
DEFAULT_EXPORT_SKIP = ("/sick_lms500/scan", "/velodyne_packets", "/ouster_packets")

# A recording whose file name is longer than this is treated as a camera recording.
CAMERA_NAME_LENGTH = 37


@dataclass(frozen=True)
class Field:
    """One message field: its recorded name, its column name and Spark type."""

    source: str
    column: str
    dtype: str

    @property
    def text_type(self) -> str:
        """Type a CSV text value of this field is read as before conforming."""
        if self.dtype in ("float", "double"):
            return "double"
        return self.dtype


@dataclass(frozen=True)
class TopicSpec:
    """How one topic conforms to its table."""

    topic: str
    table: str
    kind: str
    struct: str
    fields: tuple[Field, ...]
    antenna: str | None = None
    gps_time: bool = False
    station: bool = False
    nullable: frozenset = field(default_factory=frozenset)
    lengths: tuple[tuple[str, int], ...] = ()

    @property
    def measure_columns(self) -> list[str]:
        """Conformed measurement columns, in table order (gpstime included)."""
        out = []
        for f in self.fields:
            out.append(f.column)
            if self.gps_time and f.column == "gpsmicrosecs":
                out.append("gpstime")
        return out

    @property
    def stored_columns(self) -> list[str]:
        """Columns of the stored table, in table order, ``id`` first."""
        cols = ["id", "bag_files_id"]
        if self.station:
            cols.append("base_station_messages_id")
        return cols + self.measure_columns + list(TIME_COLUMNS)

    @property
    def required_columns(self) -> list[str]:
        """Stored columns that must not be NULL (``id`` is generated)."""
        return [c for c in self.stored_columns[1:] if c not in self.nullable]

    @property
    def csv_fields(self) -> list[tuple[str, str]]:
        """Registered legacy CSV columns with the type their text is read as."""
        out = list(CSV_TIME_FIELDS)
        out += [(f.source, f.text_type) for f in self.fields]
        if self.station:
            out.append(("BaseStationID", "string"))
        return out


def _f(items):
    return tuple(Field(s, c, t) for s, c, t in items)


# GGA position fix: recorded field, column, type.
GGA_FIELDS = _f([
    ("GPSSecs", "gpssecs", "double"),
    ("GPSMicroSecs", "gpsmicrosecs", "double"),
    ("Latitude", "latitude", "double"),
    ("Longitude", "longitude", "double"),
    ("Altitude", "altitude", "double"),
    ("GeoSep", "geosep", "float"),
    ("NavMode", "nav_mode", "int"),
    ("NumOfSats", "num_of_sats", "int"),
    ("HDOP", "hdop", "double"),
    ("AgeOfDiff", "age_of_diff", "double"),
    ("LockStatus", "lock_status", "int"),
])

# GST position-error statistics.
GST_FIELDS = _f([
    ("GPSSecs", "gpssecs", "double"),
    ("GPSMicroSecs", "gpsmicrosecs", "double"),
    ("StdMajor", "stdmajor", "double"),
    ("StdMinor", "stdminor", "double"),
    ("StdOri", "stdori", "double"),
    ("StdLat", "stdlat", "double"),
    ("StdLon", "stdlon", "double"),
    ("StdAlt", "stdalt", "double"),
])

# VTG track and ground speed.
VTG_FIELDS = _f([
    ("TrueTrack", "true_track", "float"),
    ("MagTrack", "mag_track", "float"),
    ("SpdOverGrndKnots", "spdovergrndknots", "float"),
    ("SpdOverGrndKmph", "spdovergrndkmph", "float"),
])

# Wheel encoder.
ENCODER_FIELDS = _f([
    ("mode", "encoder_mode", "string"),
    ("C1", "c1", "bigint"),
    ("C2", "c2", "bigint"),
    ("C3", "c3", "bigint"),
    ("C4", "c4", "bigint"),
    ("P1", "p1", "bigint"),
    ("E1", "e1", "bigint"),
    ("err_wrong_element_length", "err_wrong_element_length", "int"),
    ("err_bad_element_structure", "err_bad_element_structure", "int"),
    ("err_failed_time", "err_failed_time", "int"),
    ("err_bad_uppercase_character", "err_bad_uppercase_character", "int"),
    ("err_bad_lowercase_character", "err_bad_lowercase_character", "int"),
    ("err_bad_character", "err_bad_character", "int"),
])

# Trigger box.
TRIGGER_FIELDS = _f([
    ("mode", "trigger_mode", "string"),
    ("mode_counts", "trigger_mode_counts", "int"),
    ("adjone", "adjone", "int"),
    ("adjtwo", "adjtwo", "int"),
    ("adjthree", "adjthree", "int"),
    ("err_failed_mode_count", "err_failed_mode_count", "int"),
    ("err_failed_XI_format", "err_failed_xi_format", "int"),
    ("err_failed_checkInformation", "err_failed_check_information", "int"),
    ("err_trigger_unknown_error_occured", "err_trigger_unknown_error_occured", "int"),
    ("err_bad_uppercase_character", "err_bad_uppercase_character", "int"),
    ("err_bad_lowercase_character", "err_bad_lowercase_character", "int"),
    ("err_bad_three_adj_element", "err_bad_three_adj_element", "int"),
    ("err_bad_first_element", "err_bad_first_element", "int"),
    ("err_bad_character", "err_bad_character", "int"),
    ("err_wrong_element_length", "err_wrong_element_length", "int"),
])

# 2D laser scan, in table column order.
SCAN_FIELDS = _f([
    ("scan_time", "scan_time", "float"),
    ("time_increment", "time_increment", "float"),
    ("angle_min", "angle_min", "float"),
    ("angle_max", "angle_max", "float"),
    ("angle_increment", "angle_increment", "float"),
    ("range_min", "range_min", "float"),
    ("range_max", "range_max", "float"),
    ("ranges", "ranges", "array<float>"),
    ("intensities", "intensities", "array<float>"),
])

_VTG_NULLABLE = frozenset({"ros_seconds", "ros_nanoseconds"})


def _registry() -> tuple[TopicSpec, ...]:
    specs = []
    for topic_ant, table_ant in ANTENNAS:
        specs.append(TopicSpec(f"/GPS_SparkFun_{topic_ant}_GGA", f"gps_spark_fun_{table_ant}_gga",
                               "gga", "gga", GGA_FIELDS, antenna=table_ant, gps_time=True, station=True))
    for topic_ant, table_ant in ANTENNAS:
        specs.append(TopicSpec(f"/GPS_SparkFun_{topic_ant}_GST", f"gps_spark_fun_{table_ant}_gst",
                               "gst", "gst", GST_FIELDS, antenna=table_ant, gps_time=True))
    for topic_ant, table_ant in ANTENNAS:
        specs.append(TopicSpec(f"/GPS_SparkFun_{topic_ant}_VTG", f"gps_spark_fun_{table_ant}_vtg",
                               "vtg", "vtg", VTG_FIELDS, antenna=table_ant, nullable=_VTG_NULLABLE))
    specs.append(TopicSpec("/parseEncoder", "encoder", "encoder", "encoder", ENCODER_FIELDS,
                           lengths=(("encoder_mode", 50),)))
    specs.append(TopicSpec("/parseTrigger", "trigger", "trigger", "trigger", TRIGGER_FIELDS,
                           lengths=(("trigger_mode", 50),)))
    specs.append(TopicSpec("/sick_lms_5xx/scan", "sick_lms_5xx", "scan", "scan", SCAN_FIELDS))
    return tuple(specs)


REGISTERED = _registry()
BY_TOPIC = {s.topic: s for s in REGISTERED}
BY_TABLE = {s.table: s for s in REGISTERED}
KINDS = ("gga", "gst", "vtg", "encoder", "trigger", "scan")


def specs_of_kind(kind: str) -> list[TopicSpec]:
    return [s for s in REGISTERED if s.kind == kind]


# 3D LiDAR packet topics and the payload index table each one feeds.
LIDAR_TABLES = (("/velodyne_packets", "velodyne_lidar"), ("/ouster_packets", "ouster_lidar"))

# Topic to table routing: the registered sensor topics plus the LiDAR payload topics.
ROUTES = tuple((s.topic, s.table) for s in REGISTERED) + LIDAR_TABLES

# The default topic list for filtering and ingest: every registered sensor topic.
DEFAULT_TOPICS = tuple(s.topic for s in REGISTERED)


@dataclass(frozen=True)
class CustomTopicSpec:
    """A user-supplied spec for a topic that has no built-in conformer.

    ``columns`` maps each output column to a Spark SQL expression evaluated
    over the decoded message row (for example ``"raw_text"`` or
    ``"gga.Latitude"``).  The spec runs through the same conforming as the
    built-in topics: dedup, recording key, the four time columns.
    """

    topic: str
    table: str
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...] = ()
