"""End-to-end jobs: load recordings into a warehouse, export them, convert offline, dump topics.

Warehouse layout below one root folder:

* ``bag_files``: recordings dimension ``(bag_file_name, bag_files_id)``
* ``base_station_messages``: station dimension
* ``tables/<kind>``: conformed tables of one message kind partitioned by ``table_name`` and ``bag_files_id``
* ``quarantine``: rejected rows with the rules they break, partitioned by source, table and recording
* ``table_loads``: for each recording and table, whether its rows came from a bag or a CSV dump
* ``ingest_log``: one row per recording with size, first/last record time, ``parsed``

A load stages every conformed row of every topic with its verdict before any
fact row is written, then replaces the loaded recordings' partitions, then
marks the recordings parsed.  Rerunning a load replaces the same partitions
with the same rows and ids.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.arrays import array_to_text
from sensorlake.functions.names import (
    bag_stem,
    export_path,
    flattened_topic_file,
    is_bag_file,
    is_camera_recording,
)
from sensorlake.functions.times import ns_to_timestamp
from sensorlake.operators import payloads as P
from sensorlake.operators.flatten import record_time_text
from sensorlake.operators import quality as Q
from sensorlake.operators.conform import conform_all, stage_registered, table_name_of
from sensorlake.operators.keys import assign_row_ids, encode_first_seen, gga_station_names, new_keys, rank_distinct
from sensorlake.plans.catalog import attach_pose
from sensorlake.plans.conformed import (
    DEFAULT_RECORDING,
    conformed,
    frozen,
    lookup_recording_id,
    recordings,
    stations,
)
from sensorlake.session import new_work_dir
from sensorlake.sinks.csv_files import csv_line, header_line, write_text_files
from sensorlake.sinks.tables import append_partitioned, clear_partitions, read_stored, replace_partitions, staged
from sensorlake.sources.manifest import listed_recordings
from sensorlake.sources.tables import distinct_messages, read_table
from sensorlake.specs import BY_TABLE, DEFAULT_EXPORT_SKIP, KINDS, LIDAR_TABLES, REGISTERED, TIME_COLUMNS, specs_of_kind

# Station defaults applied when a name is registered: no message text; the load time.
STATION_DEFAULT_MESSAGE = None


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table is there; any error but a missing or empty folder is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _text_arrays(df: DataFrame) -> DataFrame:
    """Array columns as bracketed text, for CSV output."""
    out = df
    for f in df.schema.fields:
        if f.dataType.typeName() == "array":
            out = out.withColumn(f.name, array_to_text(f.name))
    return out


# ---- loading ---------------------------------------------------------------------------------

def table_of_topic(topic: str) -> Column:
    """Target table of a registered topic."""
    return F.create_map(*[F.lit(v) for s in REGISTERED for v in (s.topic, s.table)])[F.col(topic)]


def register_recordings(spark: SparkSession, warehouse: str, names: DataFrame, run: str, first: DataFrame | None = None) -> DataFrame:
    """All stored recordings ``(bag_file_name, bag_files_id)`` after adding the unseen ones of ``names``.

    Stored ids are permanent: a known recording keeps its id and a new one gets the next free id.
    ``first`` may give the ids of an empty warehouse.
    """
    path = f"{warehouse}/bag_files"
    if table_exists(spark, path):
        known = spark.read.parquet(path).select("bag_file_name", "bag_files_id")
    elif first is not None:
        known = staged(first, f"{run}/first_bag_files")
    else:
        known = spark.createDataFrame([], "bag_file_name string, bag_files_id int")
    new = new_keys(known, names.select("bag_file_name").distinct(), "bag_file_name", "bag_files_id")
    recs = staged(known.unionByName(new), f"{run}/bag_files")
    recs.write.mode("overwrite").parquet(path)
    return recs


def register_stations(spark: SparkSession, warehouse: str, names: DataFrame, run: str, first: DataFrame | None = None,
                      load_time: dt.datetime | None = None) -> DataFrame:
    """Station ids ``(base_station_name, base_station_messages_id)`` after adding the unseen names of ``names``.

    Overlong names have an id while their fixes are checked, so only the length rule reports them; they are not stored.
    """
    load_time = load_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    path = f"{warehouse}/base_station_messages"
    seen = names.where(F.col("base_station_name").isNotNull()).select("base_station_name").distinct()
    if table_exists(spark, path):
        known = spark.read.parquet(path).select("base_station_name", F.col("id").alias("base_station_messages_id"))
    else:
        known = spark.createDataFrame([], "base_station_name string, base_station_messages_id int")
        if first is not None:
            seen = first.join(seen, "base_station_name", "left_semi")
    new = seen if "base_station_messages_id" in seen.columns else new_keys(known, seen, "base_station_name", "base_station_messages_id")
    new = staged(new, f"{run}/stations")
    everything = staged(known.unionByName(new), f"{run}/all_stations")
    (new.where(Q.trimmed_length("base_station_name") <= Q.STATION_NAME_LENGTH)
     .select("base_station_name", F.col("base_station_messages_id").alias("id"),
             F.lit(STATION_DEFAULT_MESSAGE).cast("string").alias("base_station_message"),
             F.lit(load_time).cast("timestamp_ntz").alias("base_station_message_timestamp"))
     .write.mode("append").parquet(path))
    return everything


def clear_others(spark: SparkSession, path: str, loaded: DataFrame, written: DataFrame, keys=("table_name", "bag_files_id"), **fixed: str) -> None:
    """Remove the partitions of ``loaded`` recordings and tables that a reload did not write again.

    Only partitions left over from an earlier load are listed, a few at most.
    """
    keys = list(keys)
    stored = read_stored(spark, path)
    for column, value in fixed.items():
        stored = stored.where(F.col(column) == value)
    old = stored.select(*keys).distinct().join(loaded.select(*keys), keys, "left_semi").join(written.select(*keys), keys, "left_anti")
    clear_partitions(spark, path, [{**fixed, **r.asDict()} for r in old.collect()])


def publish_rows(spark: SparkSession, warehouse: str, kind: str, valid: DataFrame, written: DataFrame, position: str,
                 loaded: DataFrame | None = None) -> None:
    """Replace the stored rows of one message kind for the recordings and tables in ``written`` by ``valid``.

    Ids continue after the rows that stay.  ``loaded`` names recordings and tables that are emptied if they got no rows.
    """
    keys = ["table_name", "bag_files_id"]
    path = f"{warehouse}/tables/{kind}"
    start, exists = F.lit(0), table_exists(spark, path)
    if exists:
        replaced = written if loaded is None else written.select(*keys).unionByName(loaded.select(*keys)).distinct()
        tops = read_stored(spark, path).join(replaced, keys, "left_anti").groupBy("table_name").agg(F.max("id").alias("_start"))
        valid = valid.join(tops, "table_name", "left")
        start = F.coalesce(F.col("_start"), F.lit(0))
    with_ids = assign_row_ids(valid, "bag_files_id", position, start=start, partition_by="table_name")
    replace_partitions(with_ids.select("table_name", *specs_of_kind(kind)[0].stored_columns), path, keys)
    if exists and loaded is not None:
        tables = [s.table for s in specs_of_kind(kind)]
        clear_others(spark, path, loaded.where(F.col("table_name").isin(tables)), written)


def quarantined(checked: DataFrame, source: str, position: str) -> DataFrame:
    """Rejected rows of a checked frame as the quarantine stores them: whence they came, the rules they break and all values as JSON."""
    values = F.struct(*[c for c in checked.columns if c not in ("rules", "cast_rules", "antenna")])
    return checked.where(F.size("rules") > 0).select(
        F.lit(source).alias("source"), "table_name", "bag_files_id", "bag_file_name", F.col(position).cast("bigint").alias("position"),
        "rules", F.to_json(values).alias("row"))


def store_rejected(spark: SparkSession, warehouse: str, source: str, parts: list[DataFrame], loaded: DataFrame, written: DataFrame) -> None:
    """Replace the quarantined rows of the ``loaded`` recordings and tables; ``written`` are those with rejected rows."""
    path = f"{warehouse}/quarantine"
    rejected = parts[0]
    for part in parts[1:]:
        rejected = rejected.unionByName(part)
    exists = table_exists(spark, path)
    replace_partitions(rejected, path, ["source", "table_name", "bag_files_id"])
    if exists:
        clear_others(spark, path, loaded, written, source=source)


def log_loads(spark: SparkSession, warehouse: str, rows: DataFrame, run: str) -> None:
    """Note for each ``(bag_file_name, table_name)`` the source its stored rows came from."""
    path = f"{warehouse}/table_loads"
    old = spark.read.parquet(path) if table_exists(spark, path) else None
    merged = staged(merge_by_key(old, rows, ["bag_file_name", "table_name"]), f"{run}/table_loads")
    merged.write.mode("overwrite").parquet(path)


def load_recordings(spark: SparkSession, root: str, warehouse: str, names: DataFrame,
                    sizes: DataFrame | None = None, load_time: dt.datetime | None = None) -> DataFrame:
    """Load the registered topics of the recordings in ``names`` into ``warehouse``.

    ``names`` has ``bag_file_name``; ``sizes`` optionally ``(bag_file_name, bag_file_size)``.
    Returns the report ``(bag_file_name, bag_files_id, table_name, rows_routed, rows_loaded, rows_rejected)``.
    """
    run = new_work_dir(spark, "load")
    wanted = names.select("bag_file_name").distinct()
    msgs = read_table(spark, root, "bag_messages").join(wanted, "bag_file_name", "left_semi")

    # The first load numbers names by their rank over all messages.
    ranked = recordings(spark, root).join(wanted, "bag_file_name", "left_semi")
    recs = register_recordings(spark, warehouse, ranked, run, first=ranked)
    dim_st = register_stations(spark, warehouse, gga_station_names(msgs), run, stations(spark, root), load_time)

    # The registered messages are deduplicated once and staged in the shared
    # folder: each kind reads only its own folder and columns from there, and a
    # lost executor costs a re-read rather than a rescan and reshuffle of the message table.
    base = stage_registered(msgs, f"{run}/messages")

    # Validate every topic before any fact row is written.  The conformed rows are
    # staged with their verdicts, so the report, the publish and the quarantine read
    # them back instead of planning and computing every column again.
    kinds = conform_all(None, recs, dim_st, keep_station=True, base=base)
    checked = {}
    for kind in KINDS:
        spec = specs_of_kind(kind)[0]
        rules = Q.not_null_rules(spec) + Q.length_rules(spec)
        checked[kind] = staged(kinds[kind].withColumn("table_name", table_name_of(spec)).withColumn(
            "rules", Q.broken_rules(rules)), f"{run}/checked/{kind}")
    verdicts = None
    for df in checked.values():
        v = df.groupBy("bag_file_name", "bag_files_id", "table_name").agg(
            F.count(F.lit(1)).alias("rows_routed"), F.count_if(F.size("rules") == 0).alias("rows_loaded"))
        verdicts = v if verdicts is None else verdicts.unionByName(v)
    report = staged(verdicts, f"{run}/report")

    # Publish: replace everything stored of the loaded recordings, one write per message kind.
    tables = spark.createDataFrame([(s.table,) for s in REGISTERED], "table_name string")
    loaded = staged(recs.join(wanted, "bag_file_name", "left_semi").select("bag_files_id").join(F.broadcast(tables)), f"{run}/loaded")
    written = report.where("rows_loaded > 0")
    for kind in KINDS:
        publish_rows(spark, warehouse, kind, checked[kind].where(F.size("rules") == 0), written, "msg_index", loaded)
    store_rejected(spark, warehouse, "bag", [quarantined(rows, "bag", "msg_index") for rows in checked.values()], loaded,
                   report.where("rows_loaded < rows_routed"))
    log_loads(spark, warehouse, written.select("bag_file_name", "table_name", F.lit("bag").alias("source")), run)

    # Ingest log: parsed once the facts are written.
    bm_span = (msgs.groupBy("bag_file_name").agg(F.min("record_time_ns").alias("_a"),
                                                 F.max("record_time_ns").alias("_b")))
    log = (wanted.join(recs, "bag_file_name", "left").join(bm_span, "bag_file_name", "left")
           .select("bag_file_name", "bag_files_id", ns_to_timestamp("_a").alias("time_started"),
                   ns_to_timestamp("_b").alias("time_ended"), F.col("_a").isNotNull().alias("parsed")))
    if sizes is not None:
        log = log.join(sizes, "bag_file_name", "left")
    else:
        log = log.withColumn("bag_file_size", F.lit(None).cast("bigint"))
    upsert_log(spark, warehouse, log.select("bag_file_name", "bag_files_id", "bag_file_size", "time_started",
                                            "time_ended", "parsed"), run)
    return report.select("bag_file_name", F.col("bag_files_id").cast("int"), "table_name", "rows_routed",
                         "rows_loaded", (F.col("rows_routed") - F.col("rows_loaded")).alias("rows_rejected"))


def table_path(warehouse: str, table: str) -> str:
    """Folder of one stored table (a partition of its message kind's dataset)."""
    return f"{warehouse}/tables/{BY_TABLE[table].kind}/table_name={table}"


def upsert_log(spark: SparkSession, warehouse: str, rows: DataFrame, run: str) -> None:
    """Merge ``rows`` into the ingest log by ``bag_file_name`` (staged, then replaced)."""
    path = f"{warehouse}/ingest_log"
    merged = merge_by_key(spark.read.parquet(path) if table_exists(spark, path) else None, rows, ["bag_file_name"])
    merged.write.parquet(f"{run}/ingest_log")
    spark.read.parquet(f"{run}/ingest_log").write.mode("overwrite").parquet(path)


def merge_by_key(target: DataFrame | None, source: DataFrame, keys: list[str],
                 update: list[str] | None = None) -> DataFrame:
    """Rows of ``target`` whose key is in ``source`` take the source's ``update`` columns; new keys
    are inserted (other columns NULL); other rows stay.  A repeated source key is an error."""
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"source repeats key {[dup[0][k] for k in keys]}")
    if target is None:
        return source
    update = update or [c for c in source.columns if c not in keys]
    kept = target.join(source.select(*keys), keys, "left_anti")
    src = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in update])
    matched = target.join(src, keys, "inner")
    matched = matched.select(*[F.col(f"_s_{c}").alias(c) if c in update else F.col(c) for c in target.columns])
    inserted = source.join(target.select(*keys), keys, "left_anti")
    inserted = inserted.select(*[F.col(c) if c in source.columns else F.lit(None).cast(t).alias(c)
                                 for c, t in target.dtypes])
    return kept.unionByName(matched).unionByName(inserted)


def ingest_bags(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every listed recording's registered topics; report rows loaded and rejected per table."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    listed = listed_recordings(read_table(spark, root, "bag_listing"))
    sizes = listed.groupBy(F.col("file_name").alias("bag_file_name")).agg(
        F.min_by("size_bytes", "path").alias("bag_file_size"))
    return load_recordings(spark, root, warehouse, sizes.select("bag_file_name"), sizes)


# ---- exporting -------------------------------------------------------------------------------

def stored_lines(spark: SparkSession, warehouse: str, recs: DataFrame, skip=DEFAULT_EXPORT_SKIP,
                 only_id: int | None = None) -> tuple[DataFrame, dict[str, str]]:
    """CSV lines ``(path, topic, header_key, seq, line)`` of the stored rows of ``recs``, with each table's header.

    ``only_id`` prunes every table to the partitions of one recording.
    """
    lines = spark.createDataFrame([], "path string, topic string, header_key string, seq bigint, line string")
    headers = {}
    for kind in KINDS:
        path = f"{warehouse}/tables/{kind}"
        if not table_exists(spark, path):
            continue
        specs = specs_of_kind(kind)
        rows = read_stored(spark, path)
        if only_id is not None:
            rows = rows.where(F.col("bag_files_id") == F.lit(only_id))
        topic = F.create_map(*[F.lit(v) for s in specs for v in (s.table, s.topic)])[F.col("table_name")]
        columns = specs[0].stored_columns
        headers |= {s.table: header_line(columns) for s in specs}
        rows = _text_arrays(rows.join(recs.select("bag_files_id", "bag_file_name"), "bag_files_id").withColumn("topic", topic))
        lines = lines.unionByName(rows.where(~F.col("topic").isin(list(skip))).select(
            export_path("bag_file_name", "topic").alias("path"), "topic", F.col("table_name").alias("header_key"),
            F.col("id").alias("seq"), csv_line(columns).alias("line")))
    return lines, headers


def export_stored_recording(spark: SparkSession, warehouse: str, recording: str, out_root: str,
                            skip=DEFAULT_EXPORT_SKIP) -> DataFrame:
    """Every stored table of one recording as ``<stem>/<topic>.csv`` with ids; ``(path, topic, row_count)``.

    The recording's id is looked up in the stored dimension, never created;
    each table read is pruned to that recording's partition.
    """
    dim = spark.read.parquet(f"{warehouse}/bag_files")
    rec_id = lookup_recording_id(dim, recording)
    if rec_id is None:
        return spark.createDataFrame([], "path string, topic string, row_count bigint")
    lines, headers = stored_lines(spark, warehouse, dim.where(F.col("bag_files_id") == rec_id), skip, rec_id)
    report = write_text_files(spark, lines.drop("topic"), out_root, headers, new_work_dir(spark, "export"))
    topics = spark.createDataFrame([(export_path_text(recording, s.topic), s.topic) for s in REGISTERED],
                                   "path string, topic string")
    return report.where(F.col("status") == "written").join(topics, "path").select("path", "topic", "row_count")


def export_path_text(recording: str, topic: str) -> str:
    stem = recording[:-4] if recording.endswith(".bag") else recording
    return f"{stem}/{topic.replace('/', '_slash_')}.csv"


def export_recording(spark: SparkSession, root: str, recording: str = DEFAULT_RECORDING) -> DataFrame:
    """Load every recording of the messages, then export one stored recording to per-topic CSV files."""
    warehouse = new_work_dir(spark, "warehouse")
    names = read_table(spark, root, "bag_messages").select("bag_file_name").distinct()
    load_recordings(spark, root, warehouse, names)
    return export_stored_recording(spark, warehouse, recording, new_work_dir(spark, "export-out"))


# ---- offline conversion and full dumps -----------------------------------------------------

def convert_offline(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Listed recordings straight to conformed CSV files, numbering recordings and stations in memory.

    Camera recordings (names longer than 37 characters) come first in the
    numbering and write their camera frame index per topic as ``.txt``.
    """
    out_root = out_root or new_work_dir(spark, "offline-out")
    work = new_work_dir(spark, "offline")
    listed = listed_recordings(read_table(spark, root, "bag_listing")).select(
        F.col("file_name").alias("bag_file_name")).distinct()
    kind = F.when(is_camera_recording("bag_file_name"), F.lit("camera")).otherwise(F.lit("sensor"))
    numbered = rank_distinct(listed.withColumn("kind", kind), "bag_file_name", "bag_number",
                             F.when(F.col("kind") == "camera", 0).otherwise(1), F.col("bag_file_name"))
    numbered.write.parquet(f"{work}/numbers")
    numbers = spark.read.parquet(f"{work}/numbers")
    bm = read_table(spark, root, "bag_messages")
    firsts = encode_first_seen(gga_station_names(bm)).select(
        "base_station_name", F.col("id").alias("base_station_messages_id"))
    sensor = numbers.where(F.col("kind") == "sensor").select("bag_file_name", F.col("bag_number").alias("bag_files_id"))
    msgs = bm.join(sensor, "bag_file_name", "left_semi")
    kinds = conform_all(msgs, sensor, firsts)
    lines, headers = None, {}
    for kind_name in KINDS:
        spec = specs_of_kind(kind_name)[0]
        cols = [c for c in spec.stored_columns if c != "id"]
        df = _text_arrays(kinds[kind_name])
        for s in specs_of_kind(kind_name):
            headers[s.table] = header_line(cols)
        part = df.select(_topic_of(spec).alias("topic"), "bag_file_name", "msg_index", *cols,
                         table_name_of(spec).alias("header_key"))
        part = part.where(~F.col("topic").isin(list(DEFAULT_EXPORT_SKIP))).select(
            export_path("bag_file_name", "topic").alias("path"), "header_key", F.col("msg_index").alias("seq"),
            csv_line(cols).alias("line"))
        lines = part if lines is None else lines.unionByName(part)
    cam_names = numbers.where(F.col("kind") == "camera").select("bag_file_name")
    frames = P.index_camera_frames(read_table(spark, root, "payload_messages"), recordings(spark, root))
    frames = frames.join(cam_names, "bag_file_name", "left_semi")
    frame_cols = ["file_name", "bag_files_id", "image_size", "seconds", "nanoseconds", "time", "record_time"]
    headers["camera_frames"] = header_line(frame_cols)
    cam_lines = frames.where(~F.col("topic").isin(list(DEFAULT_EXPORT_SKIP))).select(
        export_path("bag_file_name", "topic").alias("path"), F.lit("camera_frames").alias("header_key"),
        F.col("msg_index").alias("seq"), csv_line(frame_cols).alias("line"))
    lines = lines.unionByName(cam_lines)
    report = write_text_files(spark, lines, out_root, headers, work)
    path_owner = (numbers.select("bag_file_name", "bag_number", "kind")
                  .withColumn("_stem", bag_stem("bag_file_name")))
    out = report.where(F.col("status") == "written").withColumn("_stem", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    return out.join(path_owner, "_stem").select("path", "bag_file_name", F.col("bag_number").cast("int"), "kind",
                                                "row_count")


def _topic_of(spec) -> Column:
    """Topic name of a conformed row (antenna spelled back into the GPS topic name)."""
    if spec.antenna is None:
        return F.lit(spec.topic)
    expr = None
    for s in specs_of_kind(spec.kind):
        cond = F.col("antenna") == F.lit(s.antenna)
        expr = F.when(cond, F.lit(s.topic)) if expr is None else expr.when(cond, F.lit(s.topic))
    return expr


# Leaf fields of the header struct, in message order.
HEADER_LEAVES = ("header.seq", "header.stamp.secs", "header.stamp.nsecs", "header.frame_id")


def dump_all_topics(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Every topic of every recording, registered or not, to flattened CSV files.

    Files are ``<stem>/<topic without leading '/', '/' as '-'>.csv`` with
    ``Time`` (record time, nine decimals), the header leaves, then the
    message's own fields (arrays stay one column), rows in message order.
    """
    out_root = out_root or new_work_dir(spark, "dump-out")
    work = new_work_dir(spark, "dump")
    bm = read_table(spark, root, "bag_messages")
    pm = read_table(spark, root, "payload_messages")
    time_text = record_time_text().cast("string")
    header_cols = [F.col(p).alias(p) for p in HEADER_LEAVES]
    lines, headers = None, {}
    structs = {s.struct: [f.source for f in s.fields] for s in REGISTERED}
    struct_fields = {}
    for f in bm.schema.fields:
        if f.name in structs:
            struct_fields[f.name] = [x.name for x in f.dataType.fields]
    groups = []
    for name, leaves in struct_fields.items():
        # One layout per topic: a message without its struct has empty fields, not other columns.
        src = bm.where(F.col("topic").isin([s.topic for s in REGISTERED if s.struct == name])).select(
            "bag_file_name", "msg_index", "topic", "record_time_ns", "header",
            *[F.col(f"{name}.{leaf}").alias(leaf) for leaf in leaves])
        groups.append((name, src, list(leaves)))
    unregistered = ~F.col("topic").isin([s.topic for s in REGISTERED])
    groups.append(("raw", bm.where(unregistered).select("bag_file_name", "msg_index", "topic", "record_time_ns",
                                                        "header", "raw_text"), ["raw_text"]))
    groups.append(("payload", pm.select("bag_file_name", "msg_index", "topic", "record_time_ns", "header",
                                        F.base64("data").alias("data"), "format"), ["data", "format"]))
    for key, src, fields in groups:
        rows = distinct_messages(src, *src.columns)
        rows = _text_arrays(rows.select("bag_file_name", "msg_index", "topic", time_text.alias("Time"),
                                        *header_cols, *[F.col(c) for c in fields]))
        cols = ["Time", *HEADER_LEAVES, *fields]
        headers[key] = header_line(cols)
        part = rows.select(flattened_topic_file("bag_file_name", "topic").alias("path"),
                           F.lit(key).alias("header_key"), F.col("msg_index").alias("seq"),
                           csv_line(cols).alias("line"), "bag_file_name", "topic")
        lines = part if lines is None else lines.unionByName(part)
    owners = lines.select("path", "bag_file_name", "topic").distinct()
    report = write_text_files(spark, lines.drop("bag_file_name", "topic"), out_root, headers, work)
    return report.join(owners, "path").select("path", "bag_file_name", "topic", "row_count")


# File each recording's scans with their pose are exported to, inside the recording's folder.
SCAN_POSE_FILE = "sick_lms_5xx_with_pose.csv"


def scan_pose_export(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Laser scans with the pose of the latest front-antenna fix, one CSV per recording.

    Each file ``<stem>/sick_lms_5xx_with_pose.csv`` holds the recording's
    conformed scans in message order with ``fix_msg_index``, ``latitude``,
    ``longitude`` and ``altitude`` of the fix ``attach_pose`` finds (empty when
    none lies within the tolerance); arrays are bracketed text.  An existing
    file is kept, not overwritten.  Returns ``(path, bag_file_name, row_count)``.
    """
    out_root = out_root or new_work_dir(spark, "scan-pose-out")
    work = new_work_dir(spark, "scan-pose")
    scans = conformed(spark, root, "scan")
    pose = attach_pose(spark, root)
    spec = specs_of_kind("scan")[0]
    cols = ["bag_files_id", "msg_index", *spec.measure_columns, "fix_msg_index", "latitude", "longitude",
            "altitude", *TIME_COLUMNS]
    rows = _text_arrays(scans.join(pose, ["bag_file_name", "msg_index"], "left").select("bag_file_name", *cols))
    path = F.concat(bag_stem("bag_file_name"), F.lit("/" + SCAN_POSE_FILE))
    lines = rows.select(path.alias("path"), F.lit("scan_pose").alias("header_key"), F.col("msg_index").alias("seq"),
                        csv_line(cols).alias("line"))
    report = write_text_files(spark, lines, out_root, {"scan_pose": header_line(cols)}, work)
    owners = scans.select("bag_file_name").distinct().withColumn("path", path)
    return (report.where(F.col("status") == "written").join(owners, "path")
            .select("path", "bag_file_name", "row_count"))


# ---- deleting and merging --------------------------------------------------------------------

def delete_ids(spark: SparkSession, dim_path: str, tables_root: str, table_names: list[str], ids: DataFrame,
               work: str) -> DataFrame:
    """Delete recordings-dimension rows by id unless a fact table still references them.

    Returns ``(id, outcome)`` with ``refused``, ``deleted`` or ``not_found``.
    The dimension is rewritten from a staged copy.
    """
    dim = spark.read.parquet(dim_path)
    refs = None
    for t in table_names:
        path = f"{tables_root}/{t}"
        if table_exists(spark, path):
            r = read_stored(spark, path).select(F.col("bag_files_id").alias("id")).distinct()
            refs = r if refs is None else refs.unionByName(r)
    refs = refs.distinct() if refs is not None else spark.createDataFrame([], "id int")
    req = ids.select(F.col("id").cast("int")).distinct()
    known = dim.select(F.col("bag_files_id").cast("int").alias("id"))
    outcome = (req.join(refs.withColumn("_ref", F.lit(True)), "id", "left")
               .join(known.withColumn("_known", F.lit(True)), "id", "left")
               .select("id", F.when(F.col("_ref"), "refused").when(F.col("_known"), "deleted")
                       .otherwise("not_found").alias("outcome")))
    outcome.write.parquet(f"{work}/outcome")
    result = spark.read.parquet(f"{work}/outcome")
    gone = result.where(F.col("outcome") == "deleted").select(F.col("id").alias("bag_files_id"))
    dim.join(gone, "bag_files_id", "left_anti").write.parquet(f"{work}/dim")
    spark.read.parquet(f"{work}/dim").write.mode("overwrite").parquet(dim_path)
    return result


def delete_fact_rows(spark: SparkSession, table_path: str, doomed: DataFrame, work: str) -> None:
    """Delete rows by ``id`` from a table partitioned by ``bag_files_id``, rewriting only affected partitions.

    A partition that loses its last row is removed.  After a failure the same call finishes the deletion.
    """
    table = read_stored(spark, table_path)
    hit = table.join(doomed.select("id"), "id", "left_semi").select("bag_files_id").distinct()
    affected = [r[0] for r in hit.collect()]
    if not affected:
        return
    keep = table.where(F.col("bag_files_id").isin(affected)).join(doomed.select("id"), "id", "left_anti")
    kept = staged(keep, f"{work}/keep-{uuid.uuid4().hex}")
    replace_partitions(kept, table_path)
    survivors = {r[0] for r in kept.select("bag_files_id").distinct().collect()}
    clear_partitions(spark, table_path, [{"bag_files_id": i} for i in affected if i not in survivors])


# Ids requested besides the dimension's own: one below the range and the largest 32-bit id.
EXTRA_DELETE_IDS = (0, 2147483647)


def delete_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Request deletion of every recording id (plus two unknown ids); referenced ids are refused."""
    work = new_work_dir(spark, "delete")
    dim_path = f"{work}/bag_files"
    recs = frozen(recordings(spark, root))
    recs.write.parquet(dim_path)
    base = stage_registered(read_table(spark, root, "bag_messages"), f"{work}/messages")
    kinds = conform_all(None, recs, frozen(stations(spark, root)), base=base)
    for kind in KINDS:
        spec = specs_of_kind(kind)[0]
        cols = [c for c in spec.stored_columns if c != "id"]
        append_partitioned(kinds[kind].select(table_name_of(spec).alias("table_name"), *cols),
                           f"{work}/tables/{kind}", ["table_name", "bag_files_id"])
    ids = spark.read.parquet(dim_path).select(F.col("bag_files_id").alias("id")).unionByName(
        spark.createDataFrame([(i,) for i in EXTRA_DELETE_IDS], "id int"))
    return delete_ids(spark, dim_path, f"{work}/tables", list(KINDS), ids, work)


# ---- per-topic CSV files and keyed merges ----------------------------------------------------

def topic_frames(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, str]]:
    """Formatted lines ``(path, topic, header_key, seq, line)`` of every recording and registered topic,
    plus the LiDAR packet index, with one header per table."""
    kinds = conform_all(read_table(spark, root, "bag_messages"), recordings(spark, root), stations(spark, root))
    lines, headers = None, {}
    for kind_name in KINDS:
        spec = specs_of_kind(kind_name)[0]
        cols = [c for c in spec.stored_columns if c != "id"]
        for s in specs_of_kind(kind_name):
            headers[s.table] = header_line(cols)
        part = _text_arrays(kinds[kind_name]).select(
            "bag_file_name", _topic_of(spec).alias("topic"), table_name_of(spec).alias("header_key"),
            F.col("msg_index").alias("seq"), csv_line(cols).alias("line"))
        lines = part if lines is None else lines.unionByName(part)
    lidar = P.index_lidar_packets(read_table(spark, root, "payload_messages"), recordings(spark, root),
                                  read_table(spark, root, "equipment"))
    lidar_cols = ["bag_files_id", "hash_tag", "location", "file_size", "file_time", "ros_seconds",
                  "ros_nanoseconds", "ros_publish_time", "ros_record_time"]
    topic = None
    for t, table in LIDAR_TABLES:
        cond = F.col("table_name") == F.lit(table)
        topic = F.when(cond, F.lit(t)) if topic is None else topic.when(cond, F.lit(t))
        headers[table] = header_line(lidar_cols)
    lines = lines.unionByName(lidar.select("bag_file_name", topic.alias("topic"), F.col("table_name").alias("header_key"),
                                           F.col("msg_index").alias("seq"), csv_line(lidar_cols).alias("line")))
    return lines.withColumn("path", export_path("bag_file_name", "topic")), headers


def write_topic_csv(spark: SparkSession, root: str, out_root: str, skip=DEFAULT_EXPORT_SKIP) -> DataFrame:
    """One headed CSV per recording and topic below ``out_root``; never overwrites.

    Returns ``(path, topic, status, row_count)`` per recording and topic with
    rows: ``written``, ``kept`` (the file existed; left unchanged) or
    ``skipped`` (topic on the skip list).
    """
    work = new_work_dir(spark, "topic-csv")
    lines, headers = topic_frames(spark, root)
    lines = staged(lines, f"{work}/lines")
    skipped = lines.where(F.col("topic").isin(list(skip))).select("path", "topic").distinct()
    todo = lines.where(~F.col("topic").isin(list(skip)))
    report = write_text_files(spark, todo.select("path", "header_key", "seq", "line"), out_root, headers, work)
    topics = todo.select("path", "topic").distinct()
    out = report.join(topics, "path").select("path", "topic", "status", "row_count").unionByName(
        skipped.select("path", "topic", F.lit("skipped").alias("status"), F.lit(0).cast("bigint").alias("row_count")))
    return staged(out, f"{work}/report")


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Merge the incremental ingest log (parsed recordings) into the trip catalog's recordings table.

    Matched rows take the log's size, times and parsed flag and keep their
    trip and path; unmatched log rows are inserted; the merged table is staged
    before it replaces the target.  A repeated source key fails and changes nothing.
    """
    from sensorlake.plans.catalog import bag_catalog_rows
    from sensorlake.streaming.incremental import ingest_incremental

    work = new_work_dir(spark, "upsert")
    target_path = f"{work}/bag_catalog"
    bag_catalog_rows(spark, root).write.parquet(target_path)
    source = ingest_incremental(spark, root).where(F.col("parsed")).select(
        "bag_file_name", "bag_file_size", "time_started", "time_ended", "parsed")
    merged = merge_by_key(spark.read.parquet(target_path), source, ["bag_file_name"],
                          ["bag_file_size", "time_started", "time_ended", "parsed"])
    merged.write.parquet(f"{work}/staged")
    spark.read.parquet(f"{work}/staged").write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path).select("bag_file_name", "trip_id", "bag_file_size", "bag_file_path",
                                                  "time_started", "time_ended", "parsed")


def create_drop_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the typed tables of every schema family, load the raw family's sensor tables, drop them all.

    Each conformed table is inserted by position into its created table, so a
    column order or type that does not match the definition fails the insert.
    Returns ``(family, table_name, column_count, rows_loaded)`` recorded before the drop.
    """
    from sensorlake.sinks import ddl

    work = new_work_dir(spark, "ddl")
    spaces = ddl.create_tables(spark, f"{work}/tables")
    try:
        kinds = conform_all(read_table(spark, root, "bag_messages"), recordings(spark, root), stations(spark, root))
        raw = spaces["raw"]
        for kind in KINDS:
            for s in specs_of_kind(kind):
                df = kinds[kind]
                if s.antenna is not None:
                    df = df.where(F.col("antenna") == s.antenna)
                rows = assign_row_ids(df, "bag_files_id", "msg_index").select(*s.stored_columns)
                # Partition columns go last in a partitioned table's insert order.
                order = [c for c in s.stored_columns if c != "bag_files_id"] + ["bag_files_id"]
                rows.select(*order).write.insertInto(f"{raw}.{s.table}")
        report = []
        for family, tables in ddl.families().items():
            for table, cols in tables.items():
                n = spark.table(f"{spaces[family]}.{table}").count()
                report.append((family, table, len(cols), n))
        spark.createDataFrame(report, "family string, table_name string, column_count int, rows_loaded bigint") \
            .write.parquet(f"{work}/report")
    finally:
        ddl.drop_tables(spark, spaces)
    return spark.read.parquet(f"{work}/report")
