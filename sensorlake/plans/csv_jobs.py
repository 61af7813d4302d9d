"""Jobs over per-topic CSV dumps: read, check, cast, infer, and load into the conformed tables.

Dumps arrive as rows ``(path, content)`` (see ``sensorlake.sources.csv_text``).
Registered columns bind by header name, never position, except in
``load_csv_to_table`` which appends by position as a bulk copy does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.names import export_path, strip_quotes
from sensorlake.functions.times import gps_time, publish_time, record_time_seconds
from sensorlake.operators import quality as Q
from sensorlake.operators.keys import assign_row_ids, new_keys
from sensorlake.plans.conformed import recordings, stations
from sensorlake.plans.jobs import (
    ingest_bags,
    log_loads,
    publish_rows,
    quarantined,
    register_recordings,
    register_stations,
    store_rejected,
    stored_lines,
    table_exists,
    table_of_topic,
)
from sensorlake.session import new_work_dir
from sensorlake.sinks.csv_files import write_text_files
from sensorlake.sinks.tables import append_partitioned, read_stored, staged
from sensorlake.sources import csv_text as T
from sensorlake.sources.tables import read_table
from sensorlake.specs import KINDS, REGISTERED, TopicSpec, specs_of_kind


def dump_files(spark: SparkSession, root: str) -> DataFrame:
    """The dump files with their layout, recording stem and topic name parts."""
    files = read_table(spark, root, "topic_csv_files")
    layout, stem, name = T.file_layout("path")
    return files.select("path", "content", layout.alias("layout"), stem.alias("stem"), name.alias("name"))


def registered_columns(spark: SparkSession) -> DataFrame:
    """``(topic, column_name, text_type, ordinal)`` of every registered CSV column (a fixed literal)."""
    rows = [(s.topic, n, t, i) for s in REGISTERED for i, (n, t) in enumerate(s.csv_fields)]
    return spark.createDataFrame(rows, "topic string, column_name string, text_type string, ordinal int")


def registered_names(spark: SparkSession) -> DataFrame:
    """``(topic, names)``: the registered CSV column names of each topic."""
    rows = [(s.topic, [n for n, _ in s.csv_fields]) for s in REGISTERED]
    return spark.createDataFrame(rows, "topic string, names array<string>")


def legacy_files(spark: SparkSession, root: str) -> DataFrame:
    """Legacy-layout dumps of registered topics with ``topic``, ``bag_file_name``, ``dialect`` and ``complete``."""
    files = dump_files(spark, root).where(F.col("layout") == "csv")
    files = files.withColumn("topic", F.replace(F.col("name"), F.lit("_slash_"), F.lit("/")))
    files = files.join(F.broadcast(registered_names(spark)), "topic")
    return files.select("path", "content", "topic", F.concat(F.col("stem"), F.lit(".bag")).alias("bag_file_name"),
                        F.lit("legacy").alias("dialect"), (F.size(F.array_except("names", T.header_fields())) == 0).alias("complete"))


def present_specs(files: DataFrame) -> list[TopicSpec]:
    """Registered topics that have at least one file (at most the registry's size, so collected)."""
    topics = {r[0] for r in files.select("topic").distinct().collect()}
    return [s for s in REGISTERED if s.topic in topics]


def read_topic_csv(spark: SparkSession, root: str) -> DataFrame:
    """Legacy dumps in long form: one row per data line and registered column, by header name."""
    files = legacy_files(spark, root).where("complete")
    lines = T.csv_lines(files, "topic")
    cols = F.broadcast(registered_columns(spark))
    long = lines.join(cols, "topic")
    pos = F.array_position(F.col("header"), F.col("column_name"))
    value = T.as_null(F.try_element_at(F.col("fields"), pos.cast("int")))
    return long.select("path", "line_no", "column_name", value.alias("value"))


def _empty(v: Column) -> Column:
    return v.isNull() | (F.trim(v) == F.lit(""))


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per legacy dump: data lines, lines kept, and lines dropped because every selected column is empty."""
    values = read_topic_csv(spark, root)
    per_line = values.groupBy("path", "line_no").agg(
        F.max(F.when(~_empty(F.col("value")), F.lit(1)).otherwise(F.lit(0))).alias("_has"))
    counts = per_line.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), F.sum("_has").cast("bigint").alias("kept"))
    # A file with a header and no data lines has its row too.
    files = legacy_files(spark, root).where("complete").select("path")
    lines, kept = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("lines", "kept"))
    return files.join(counts, "path", "left").select("path", lines.alias("lines"), kept.alias("kept"), (lines - kept).alias("dropped"))


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every registered CSV value that cannot be read as its column's registered type."""
    values = read_topic_csv(spark, root).where(F.col("value").isNotNull())
    files = legacy_files(spark, root).select("path", "topic")
    typed = values.join(files, "path").join(F.broadcast(registered_columns(spark)), ["topic", "column_name"])
    bad = None
    for t in ("bigint", "int", "double"):
        part = typed.where((F.col("text_type") == t) & ~T.readable(F.col("value"), t))
        bad = part if bad is None else bad.unionByName(part)
    return bad.select("path", "line_no", "column_name", "value", F.col("text_type").alias("target_type"))


# ---- conforming CSV lines ------------------------------------------------------------------

# Names of the header stamp and record time in each raw layout.
STAMP_FIELDS = {"legacy": ("secs", "nsecs", "rosbagTimestamp"), "flattened": ("header.stamp.secs", "header.stamp.nsecs", "Time")}


def raw_fields(spec: TopicSpec, dialect: str) -> list[str]:
    """Every field a raw dump of the topic must have in the given layout."""
    return [*STAMP_FIELDS[dialect], *[f.source for f in spec.fields], *(["BaseStationID"] if spec.station else [])]


def conform_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Raw dump lines of one message kind, in either layout (``dialect``), as typed columns of its table, without ids.

    Keeps ``path``, ``line_no``, ``bag_file_name`` and ``topic``.  ``record_ns`` is the record time in nanoseconds,
    ``cast_rules`` names the values that cannot be read, ``blank`` tells that every field is empty.
    """
    spec = specs_of_kind(kind)[0]
    keys = ["path", "line_no", "bag_file_name", "topic"]
    secs, nsecs, record = zip(*STAMP_FIELDS.values())
    legacy = F.col("dialect") == "legacy"
    # Column, its field in the dump and how the text is read. Each text is taken from the line once.
    columns = [(f.column, [f.source], lambda t, f=f: T.read_typed(t, f.text_type).cast(f.dtype)) for f in spec.fields]
    if spec.station:
        columns.append(("base_station_name", ["BaseStationID"], strip_quotes))
    columns += [("ros_seconds", secs, lambda t: T.read_integer(t, "bigint")), ("ros_nanoseconds", nsecs, lambda t: T.read_integer(t, "bigint")),
                ("record_ns", record, lambda t: F.when(legacy, T.read_integer(t, "bigint")).otherwise(T.read_seconds_as_ns(t)))]
    texts = lines.select(*keys, "dialect", *[T.bound_text(*source).alias(f"_{column}") for column, source, _ in columns])
    typed = texts.select("*", *[read(F.col(f"_{column}")).alias(column) for column, _, read in columns])
    unread = [(f"cast:{column}", F.col(f"_{column}").isNotNull() & F.col(column).isNull()) for column, _, _ in columns]
    blank = F.trim(F.concat_ws("", *[f"_{column}" for column, _, _ in columns])) == ""
    out = typed.select(*keys, *[column for column, _, _ in columns], Q.broken_rules(unread).alias("cast_rules"), blank.alias("blank"))
    if spec.gps_time:
        out = out.withColumn("gpstime", gps_time("gpssecs", "gpsmicrosecs"))
    return out.withColumns({"ros_publish_time": publish_time("ros_seconds", "ros_nanoseconds"),
                            "ros_record_time": record_time_seconds("record_ns")})


def register_keys(spark: SparkSession, root: str, work: str, bag_names: DataFrame,
                  station_names: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Store the recording and station dimensions below ``work``, add unseen names, read both back.

    Existing ids are those the message tables give; names only the dumps
    know get ids after the stored maximum.
    """
    rec_path, st_path = f"{work}/bag_files", f"{work}/base_station_messages"
    recordings(spark, root).write.parquet(rec_path)
    stations(spark, root).write.parquet(st_path)
    stored = spark.read.parquet(rec_path)
    new_keys(stored, bag_names.distinct(), "bag_file_name", "bag_files_id").write.mode("append").parquet(rec_path)
    if station_names is not None:
        st = spark.read.parquet(st_path)
        names = station_names.where(F.col("base_station_name").isNotNull()).distinct()
        new_keys(st, names, "base_station_name", "base_station_messages_id").write.mode("append").parquet(st_path)
    return spark.read.parquet(rec_path), spark.read.parquet(st_path)


def attach_keys(rows: DataFrame, recs: DataFrame, sts: DataFrame) -> DataFrame:
    out = rows.join(recs, "bag_file_name", "left")
    if "base_station_name" in rows.columns:
        out = out.join(sts, "base_station_name", "left")
    return out


def ingest_csvs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load legacy dumps of registered topics into the tables that bag loads fill too; one report row per file.

    A file lacking a registered column fails as a whole; lines whose
    registered columns are all empty are dropped; a line with an unreadable
    value or one breaking a not-null or length rule goes to the quarantine.  A file with at least
    one loaded row replaces what the table holds of its recording; any other file changes no table.
    Recordings and stations keep the ids the warehouse gave them.
    """
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    run = new_work_dir(spark, "ingest-csvs")
    files = legacy_files(spark, root)
    report_files = staged(files.drop("content"), f"{run}/files")
    whole = report_files.where("complete")
    lines = T.csv_lines(files.where("complete"), "topic", "dialect", "bag_file_name")
    kinds = list(dict.fromkeys(s.kind for s in present_specs(whole)))
    parsed = {}
    for kind in kinds:
        of_kind = lines.where(F.col("topic").isin([s.topic for s in specs_of_kind(kind)]))
        parsed[kind] = staged(conform_lines(of_kind, kind).where(~F.col("blank")).drop("blank", "record_ns"), f"{run}/parsed/{kind}")
    recs = register_recordings(spark, warehouse, whole.select("bag_file_name"), run)
    seen = parsed["gga"].select("base_station_name") if "gga" in parsed else spark.createDataFrame([], "base_station_name string")
    sts = register_stations(spark, warehouse, seen, run)

    counts = spark.createDataFrame([], "path string, rows_read bigint, rows_loaded bigint")
    checked = {}
    for kind, rows in parsed.items():
        specs = specs_of_kind(kind)
        rules = F.concat("cast_rules", Q.broken_rules(Q.not_null_rules(specs[0]) + Q.length_rules(specs[0])))
        table = F.create_map(*[F.lit(v) for s in specs for v in (s.topic, s.table)])[F.col("topic")]
        checked[kind] = attach_keys(rows, recs, sts).withColumns({"table_name": table, "rules": F.array_sort(F.array_distinct(rules))})
        counts = counts.unionByName(checked[kind].groupBy("path").agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if(F.size("rules") == 0).alias("rows_loaded")))
    counts = staged(counts, f"{run}/counts")
    loaded = staged(_recording_tables(whole.join(counts.where("rows_loaded > 0"), "path"), recs), f"{run}/loaded")
    for kind, rows in checked.items():
        publish_rows(spark, warehouse, kind, rows.where(F.size("rules") == 0), loaded, "line_no")
    rejected = [quarantined(rows, "csv", "line_no") for rows in checked.values()]
    if rejected:
        bad = counts.where("rows_loaded < rows_read")
        store_rejected(spark, warehouse, "csv", rejected, _recording_tables(whole, recs), _recording_tables(whole.join(bad, "path"), recs))
    log_loads(spark, warehouse, whole.join(counts.where("rows_loaded > 0"), "path").select(
        "bag_file_name", table_of_topic("topic").alias("table_name"), F.lit("csv").alias("source")), run)

    n_read, n_loaded = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows_read", "rows_loaded"))
    return report_files.join(counts, "path", "left").select(
        "path", "topic", "bag_file_name", F.when(F.col("complete"), "loaded").otherwise("missing_column").alias("status"),
        n_read.alias("rows_read"), n_loaded.alias("rows_loaded"), (n_read - n_loaded).alias("rows_rejected"))


def _recording_tables(files: DataFrame, recs: DataFrame) -> DataFrame:
    """Distinct ``(table_name, bag_files_id)`` that files belong to."""
    return files.join(recs, "bag_file_name").select(table_of_topic("topic").alias("table_name"), "bag_files_id").distinct()


def load_bags_and_csvs(spark: SparkSession, root: str, warehouse: str | None = None, out_root: str | None = None) -> DataFrame:
    """Load listed recordings, then legacy dumps, into one warehouse and export every stored recording to CSV files.

    Where a dump loads, its rows take the place of those that the bag gave for the same recording and table.
    One row per recording and table with stored rows: their source, number and exported file.
    Running it again on the same warehouse gives the same report; existing files are kept.
    """
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    out_root = out_root or new_work_dir(spark, "export-out")
    ingest_bags(spark, root, warehouse)
    ingest_csvs(spark, root, warehouse)
    recs = spark.read.parquet(f"{warehouse}/bag_files")
    lines, headers = stored_lines(spark, warehouse, recs, skip=())
    write_text_files(spark, lines.drop("topic"), out_root, headers, new_work_dir(spark, "export"))
    counts = _union_all([read_stored(spark, f"{warehouse}/tables/{kind}").groupBy("table_name", "bag_files_id").agg(
        F.count(F.lit(1)).alias("row_count")) for kind in KINDS if table_exists(spark, f"{warehouse}/tables/{kind}")])
    topic = F.create_map(*[F.lit(v) for s in REGISTERED for v in (s.table, s.topic)])[F.col("table_name")]
    return (counts.join(recs, "bag_files_id").join(spark.read.parquet(f"{warehouse}/table_loads"), ["bag_file_name", "table_name"])
            .select("bag_file_name", F.col("bag_files_id").cast("int"), "table_name", "source", "row_count",
                    export_path("bag_file_name", topic).alias("path")))


# ---- exported (conformed layout) files ----------------------------------------------------

def export_files(spark: SparkSession, root: str) -> DataFrame:
    """Conformed-layout dumps with their topic and recording name."""
    files = dump_files(spark, root).where(F.col("layout") == "export")
    return files.select("path", "content", F.replace(F.col("name"), F.lit("_slash_"), F.lit("/")).alias("topic"),
                        F.concat(F.col("stem"), F.lit(".bag")).alias("bag_file_name"))


def stored_types(spec: TopicSpec) -> list[tuple[str, str]]:
    """``(column, type)`` of the stored table in column order."""
    types = {"id": "bigint", "bag_files_id": "int", "base_station_messages_id": "int", "gpstime": "double",
             "ros_seconds": "bigint", "ros_nanoseconds": "bigint", "ros_publish_time": "double",
             "ros_record_time": "double"}
    types.update({f.column: f.dtype for f in spec.fields})
    return [(c, types[c]) for c in spec.stored_columns]


def load_csv_to_table(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append each export file to its topic's table by column position, all or nothing per file."""
    work = work or new_work_dir(spark, "load-csv")
    files = export_files(spark, root).cache()
    lines = T.csv_lines(files, "topic")
    reports = []
    for spec in present_specs(files):
        cols = stored_types(spec)
        tl = lines.where(F.col("topic") == spec.topic)
        typed, bad = [], []
        for i, (c, t) in enumerate(cols, start=1):
            text = F.try_element_at(F.col("fields"), F.lit(i))
            text = F.when(text != F.lit(""), text)
            typed.append(T.read_typed(text, t).cast(t).alias(c))
            bad.append(~T.readable(text, t))
            if c in spec.required_columns:
                bad.append(text.isNull())
        wrong_count = (F.size("header") != F.lit(len(cols))) | (F.size("fields") != F.lit(len(cols)))
        flagged = tl.select("path", "line_no", *typed,
                            (wrong_count | F.greatest(*[F.coalesce(b, F.lit(False)) for b in bad])).alias("_bad"))
        verdict = flagged.groupBy("path").agg(F.max(F.col("_bad").cast("int")).alias("_bad"),
                                              F.count(F.lit(1)).alias("_n"))
        good_rows = flagged.join(verdict.where(F.col("_bad") == 0).select("path"), "path", "left_semi")
        target = f"{work}/tables/{spec.table}"
        # Ids continue after the rows the table already holds.
        last = spark.read.parquet(target).agg(F.max("id")).first()[0] if table_exists(spark, target) else None
        rows = assign_row_ids(good_rows.drop("id", "_bad"), "path", "line_no", start=last or 0)
        append_partitioned(rows.select(*[c for c, _ in cols]), target)
        reports.append(verdict)
    # A file without data lines has no verdict; it appends nothing, unless its columns do not fit.
    widths = F.create_map(*[F.lit(v) for s in REGISTERED for v in (s.topic, len(s.stored_columns))])
    out = files.select("path", "topic", (F.size(T.header_fields()) == widths[F.col("topic")]).alias("_fits")).join(
        _union_all(reports), "path", "left")
    ok = F.coalesce(F.col("_bad") == 0, "_fits", F.lit(False))
    return out.select("path", table_of_topic("topic").alias("target_table"), F.when(ok, "appended").otherwise("rejected").alias("status"),
                      F.when(ok, F.coalesce("_n", F.lit(0))).otherwise(0).cast("bigint").alias("rows_appended"))


def reload_exports(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load exported conformed files back by column name; ids and recording ids are assigned anew."""
    work = work or new_work_dir(spark, "reload")
    files = export_files(spark, root).cache()
    lines = T.csv_lines(files, "topic", "bag_file_name")
    recs, sts = register_keys(spark, root, work, files.select("bag_file_name"), None)
    reports = []
    for spec in present_specs(files):
        cols = [(c, t) for c, t in stored_types(spec) if c not in ("id", "bag_files_id")]
        tl = lines.where(F.col("topic") == spec.topic)
        typed, rules = [], []
        for c, t in cols:
            text = T.as_null(T.field(c))
            typed.append(T.read_typed(text, t).cast(t).alias(c))
            rules.append((f"cast:{c}", ~T.readable(text, t)))
            if c in spec.required_columns:
                rules.append((f"not_null:{c}", text.isNull()))
        checked = tl.select("path", "line_no", "bag_file_name", *typed, Q.broken_rules(rules).alias("rules"))
        staged = f"{work}/staged/{spec.table}"
        attach_keys(checked, recs, sts).write.parquet(staged)
        back = spark.read.parquet(staged)
        valid = back.where(F.size("rules") == 0)
        stored_cols = [c for c in spec.stored_columns if c != "id"]
        append_partitioned(assign_row_ids(valid, "path", "line_no").select("id", *stored_cols),
                           f"{work}/tables/{spec.table}")
        reports.append(back.groupBy("path").agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.sum(F.when(F.size("rules") == 0, 1).otherwise(0)).cast("bigint").alias("rows_loaded")))
    out = files.select("path", "topic").join(_union_all(reports), "path", "left")
    return out.select("path", "topic", F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                      F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                      F.coalesce(F.col("rows_read") - F.col("rows_loaded"), F.lit(0)).cast("bigint")
                      .alias("rows_rejected"))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- any headed CSV -----------------------------------------------------------------------

_BIGINT_TEXT = r"^[+-]?[0-9]+$"


def read_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Per file and header column: ``bigint``, ``double`` or ``string``, inferred from the values."""
    files = read_table(spark, root, "topic_csv_files")
    lines = T.csv_lines(files)
    cells = lines.select("path", "header", F.posexplode("fields").alias("_i", "value"))
    cells = cells.where(F.col("_i") < F.size("header")).where(F.col("value") != F.lit(""))
    is_big = F.col("value").rlike(_BIGINT_TEXT) & F.col("value").try_cast("bigint").isNotNull()
    is_dbl = T.read_double(F.col("value")).isNotNull()
    stats = cells.groupBy("path", "_i").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(is_big.cast("int")).alias("_big"), F.sum(is_dbl.cast("int")).alias("_dbl"))
    hdr = T.headers(files).select("path", F.posexplode("header").alias("_i", "column_name"))
    out = hdr.join(stats, ["path", "_i"], "left")
    kind = (F.when(F.coalesce("_n", F.lit(0)) == 0, F.lit("string"))
            .when(F.col("_big") == F.col("_n"), F.lit("bigint"))
            .when(F.col("_dbl") == F.col("_n"), F.lit("double")).otherwise(F.lit("string")))
    return out.select("path", (F.col("_i") + 1).cast("int").alias("position"), "column_name", kind.alias("inferred_type"))


def dump_dialect() -> Column:
    """Layout of a dump by the column names in ``header``."""
    def has(*names: str) -> Column:
        return T.has_columns(names)

    return (F.when(has("rosbagTimestamp", "secs", "nsecs"), "legacy").when(has("Time", "header.stamp.secs"), "flattened")
            .when(has("ros_seconds", "ros_record_time"), "conformed").otherwise("unknown"))


def dump_topic() -> Column:
    """Topic of a dump from its ``path``; the flattened layout spells ``/`` in file names as ``-``."""
    name = F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"\.csv$", "")
    return F.when(F.col("dialect") == "flattened", F.concat(F.lit("/"), F.replace(name, F.lit("-"), F.lit("/")))).otherwise(
        F.replace(name, F.lit("_slash_"), F.lit("/")))


def read_csv_dialect(spark: SparkSession, root: str) -> DataFrame:
    """Per file: header layout, topic, data lines and the range of record times."""
    files = read_table(spark, root, "topic_csv_files")
    known = T.headers(files).withColumn("dialect", dump_dialect()).select("path", "dialect", dump_topic().alias("topic"))
    lines = T.csv_lines(files).withColumn("dialect", dump_dialect())
    rec = (F.when(F.col("dialect") == "legacy", T.read_integer(T.as_null(T.field("rosbagTimestamp")), "bigint").cast("double") / F.lit(1e9))
           .when(F.col("dialect") == "flattened", T.as_null(T.field("Time")).try_cast("decimal(38,9)").cast("double"))
           .when(F.col("dialect") == "conformed", T.read_double(T.as_null(T.field("ros_record_time")))))
    stats = lines.select("path", rec.alias("_t")).groupBy("path").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("_t").alias("min_record_time"), F.max("_t").alias("max_record_time"))
    return known.join(stats, "path", "left").select(
        "path", "dialect", "topic", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "min_record_time", "max_record_time")
