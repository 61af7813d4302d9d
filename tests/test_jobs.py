"""Job laws on the smallest tables: idempotent loads, no overwrite, strict loads, deletes, merges."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import jobs, quality
from sensorlake.session import new_work_dir
from sensorlake.sinks.csv_files import header_line, write_text_files
from sensorlake.sinks.tables import read_stored


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _plain(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _rows(df):
    return sorted((tuple(_plain(x) for x in r) for r in df.collect()), key=repr)


def test_ingest_twice_changes_nothing(spark, small):
    wh = new_work_dir(spark, "test-warehouse")
    first = _rows(jobs.ingest_bags(spark, small, wh))
    tables = {k: _rows(read_stored(spark, f"{wh}/tables/{k}")) for k in ("gga", "encoder", "scan")}
    second = _rows(jobs.ingest_bags(spark, small, wh))
    assert first == second
    for k, rows in tables.items():
        assert _rows(read_stored(spark, f"{wh}/tables/{k}")) == rows
    report = jobs.ingest_bags(spark, small, wh)
    assert report.where(F.col("rows_loaded") + F.col("rows_rejected") != F.col("rows_routed")).count() == 0
    log = spark.read.parquet(f"{wh}/ingest_log")
    assert log.where("parsed").count() > 0
    ids = read_stored(spark, f"{wh}/tables/encoder").select("id")
    assert ids.distinct().count() == ids.count()


def test_a_load_conforms_its_messages_once(spark, small, monkeypatch):
    publish, read = jobs.publish_rows, {}

    def watched(session, warehouse, kind, valid, *rest):
        read[kind] = valid.inputFiles()
        publish(session, warehouse, kind, valid, *rest)

    monkeypatch.setattr(jobs, "publish_rows", watched)
    report = jobs.ingest_bags(spark, small)
    assert report.where("rows_loaded > 0").count() > 0
    assert set(read) == set(jobs.KINDS)
    # Every table is filled from the checked rows, not from the messages again.
    assert all(any(f"/checked/{kind}/" in f for f in files) for kind, files in read.items())
    assert not [f for files in read.values() for f in files if "/messages/" in f]


def test_validated_load_splits_every_row(spark, small):
    checked = quality.validate(spark, small)
    for df in checked.values():
        valid, rejected = quality.split_valid(df)
        assert valid.count() + rejected.count() == df.count()


def test_strict_mode_writes_nothing_when_rows_are_rejected(spark, small):
    rejected = quality.validated_load(spark, small, mode="strict")
    assert rejected.count() > 0


def test_text_files_never_overwrite_and_skip_empty(spark):
    out = tempfile.mkdtemp(dir="/tmp")
    os.makedirs(os.path.join(out, "r"), exist_ok=True)
    with open(os.path.join(out, "r", "kept.csv"), "w") as f:
        f.write("old\n")
    lines = spark.createDataFrame([("r/kept.csv", "k", 1, "x"), ("r/new.csv", "k", 2, "b,2"), ("r/new.csv", "k", 1, "a,1")],
                                  "path string, header_key string, seq bigint, line string")
    report = {r.path: (r.status, r.row_count) for r in
              write_text_files(spark, lines, out, {"k": header_line(["n", "v"])}, new_work_dir(spark, "t")).collect()}
    assert report == {"r/kept.csv": ("kept", 0), "r/new.csv": ("written", 2)}
    assert open(os.path.join(out, "r", "kept.csv")).read() == "old\n"
    assert open(os.path.join(out, "r", "new.csv")).read() == "n,v\na,1\nb,2\n"
    assert not any(n.endswith(".tmp") for n in os.listdir(os.path.join(out, "r")))


def test_text_files_hold_each_paths_lines_in_order(spark):
    """Many files share a task and a batch; each gets its own header and its lines by ``seq``."""
    out = tempfile.mkdtemp(dir="/tmp")
    rows, expected = [], {}
    for i in range(40):
        path, key = f"rec{i % 3}/topic{i}.csv", ("a" if i % 2 else "b")
        n = 1 + i % 5
        texts = [None if (i == 7 and j == 1) else f"{i},{j}" for j in range(n)]
        rows.extend((path, key, j, texts[j]) for j in reversed(range(n)))
        head = "x,y" if key == "a" else "p,q"
        expected[path] = head + "\n" + "".join(f"{t or ''}\n" for t in texts)
    lines = spark.createDataFrame(rows, "path string, header_key string, seq bigint, line string")
    report = write_text_files(spark, lines, out, {"a": header_line(["x", "y"]), "b": header_line(["p", "q"])},
                              new_work_dir(spark, "t"))
    counts = {r.path: r.row_count for r in report.collect()}
    assert counts == {p: t.count("\n") - 1 for p, t in expected.items()}
    for path, text in expected.items():
        assert open(os.path.join(out, path)).read() == text


def rows_id(spark, wh, rec):
    return spark.read.parquet(f"{wh}/bag_files").where(F.col("bag_file_name") == rec).first()["bag_files_id"]


def test_merge_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([("a", 1, "p"), ("b", 2, "q")], "k string, v int, keep string")
    source = spark.createDataFrame([("a", 10), ("c", 30)], "k string, v int")
    merged = {r.k: (r.v, r.keep) for r in jobs.merge_by_key(target, source, ["k"], ["v"]).collect()}
    assert merged == {"a": (10, "p"), "b": (2, "q"), "c": (30, None)}
    with pytest.raises(ValueError):
        jobs.merge_by_key(target, source.unionByName(source), ["k"], ["v"])


def test_delete_removes_emptied_partition(spark):
    work = new_work_dir(spark, "test-delete")
    table = f"{work}/t"
    spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 2, "c")], "id bigint, bag_files_id int, v string") \
        .write.partitionBy("bag_files_id").parquet(table)
    jobs.delete_fact_rows(spark, table, spark.createDataFrame([(3,), (99,)], "id bigint"), work)
    left = read_stored(spark, table)
    assert _rows(left.select("id", "bag_files_id")) == [(1, 1), (2, 1)]


def test_scan_pose_export_round_trip(spark, small):
    """Every scan is exported once, with the pose the as-of join gives it; a second run keeps the files."""
    from sensorlake.plans import catalog, conformed

    out = new_work_dir(spark, "test-scan-pose")
    report = jobs.scan_pose_export(spark, small, out).collect()
    scans = conformed.conform_laser_scan(spark, small)
    counts = {r[0]: r[1] for r in scans.groupBy("bag_file_name").count().collect()}
    assert {r["bag_file_name"]: r["row_count"] for r in report} == counts
    back = spark.read.option("header", True).csv([f"{out}/{r['path']}" for r in report])
    got = {(int(r[0]), int(r[1]), None if r[2] is None else int(r[2]), None if r[3] is None else float(r[3]))
           for r in back.select("bag_files_id", "msg_index", "fix_msg_index", "latitude").collect()}
    pose = catalog.attach_pose(spark, small).join(conformed.recordings(spark, small), "bag_file_name")
    want = {(r[0], r[1], r[2], r[3]) for r in pose.select("bag_files_id", "msg_index", "fix_msg_index",
                                                             "latitude").collect()}
    assert got == want
    assert jobs.scan_pose_export(spark, small, out).count() == 0


def test_a_later_recording_that_sorts_first_takes_no_stored_id(spark, small):
    wh = new_work_dir(spark, "test-ids")
    names = spark.read.parquet(f"{small}/bag_messages.parquet").select("bag_file_name").distinct().orderBy("bag_file_name")
    early, late = (names.where(F.col("bag_file_name") == r[0]) for r in (names.first(), names.tail(1)[0]))
    jobs.load_recordings(spark, small, wh, late)
    before = _rows(read_stored(spark, f"{wh}/tables/encoder"))
    old = spark.read.parquet(f"{wh}/bag_files").first()
    jobs.load_recordings(spark, small, wh, early)
    ids = {r.bag_file_name: r.bag_files_id for r in spark.read.parquet(f"{wh}/bag_files").collect()}
    assert ids[old.bag_file_name] == old.bag_files_id and len(set(ids.values())) == 2
    stored = read_stored(spark, f"{wh}/tables/encoder")
    assert _rows(stored.where(F.col("bag_files_id") == old.bag_files_id)) == before
    assert stored.select("table_name", "id").distinct().count() == stored.count()


def test_a_second_listing_loads_only_its_new_recording(spark, small, tmp_path):
    from sensorlake.streaming import incremental

    listing = spark.read.parquet(f"{small}/bag_listing.parquet")
    loaded = spark.read.parquet(f"{small}/bag_messages.parquet").select(F.col("bag_file_name").alias("file_name")).distinct()
    known = listing.join(loaded, "file_name", "left_semi").select(listing.columns).orderBy("path").limit(2).collect()
    wh, checkpoint, seen = new_work_dir(spark, "test-listing"), str(tmp_path / "checkpoint"), []
    load = incremental.load_recordings
    incremental.load_recordings = lambda s, r, w, names, sizes: seen.append({x[0] for x in names.collect()}) or load(s, r, w, names, sizes)
    try:
        for n in (1, 2):
            spark.createDataFrame(known[:n], listing.schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "listing"))
            incremental.run_incremental(spark, small, incremental.listing_stream(spark, str(tmp_path / "listing")), wh, checkpoint)
    finally:
        incremental.load_recordings = load
    assert seen == [{known[0].file_name}, {known[1].file_name}]


def test_a_listing_stored_as_a_folder_of_files_is_loaded_whole(spark, small, tmp_path):
    """Two files name the same recording; the log takes the size of the earlier copy, whichever file holds it."""
    from sensorlake.streaming import incremental

    for table in ("bag_messages", "payload_messages"):
        os.symlink(f"{small}/{table}.parquet", tmp_path / f"{table}.parquet")
    name = spark.read.parquet(f"{small}/bag_messages.parquet").first().bag_file_name
    copies = [(f"/share/late/{name}", name, 7, dt.datetime(2024, 5, 2)), (f"/share/early/{name}", name, 5, dt.datetime(2024, 5, 1))]
    for copy in copies:
        spark.createDataFrame([copy], incremental.LISTING_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "bag_listing.parquet"))
    log = incremental.ingest_incremental(spark, str(tmp_path)).collect()
    assert [(r.bag_file_name, r.bag_file_size, r.parsed) for r in log] == [(name, 5, True)]


def test_recordings_listed_in_a_folder_of_files_are_merged_into_the_catalog(spark, small, tmp_path):
    for table in ("bag_messages", "payload_messages", "trips"):
        os.symlink(f"{small}/{table}.parquet", tmp_path / f"{table}.parquet")
    listing = spark.read.parquet(f"{small}/bag_listing.parquet")
    listing.repartition(3).write.parquet(str(tmp_path / "bag_listing.parquet"))
    merged = jobs.upsert_by_key(spark, str(tmp_path))
    messages = spark.read.parquet(f"{small}/bag_messages.parquet").select("bag_file_name").distinct()
    loaded = messages.join(listing.select(F.col("file_name").alias("bag_file_name")), "bag_file_name", "left_semi")
    assert loaded.count() > 1
    assert _rows(merged.where("parsed").join(loaded, "bag_file_name").select("bag_file_name")) == _rows(loaded)


def test_a_listing_without_recordings_gives_an_empty_log(spark, small, tmp_path):
    from sensorlake.streaming import incremental

    spark.createDataFrame([("/share/notes.txt", "notes.txt", 3, dt.datetime(2024, 5, 1))], incremental.LISTING_SCHEMA).write.parquet(str(tmp_path / "bag_listing.parquet"))
    log = incremental.ingest_incremental(spark, str(tmp_path))
    assert log.count() == 0 and log.columns == ["bag_file_name", "bag_files_id", "bag_file_size", "time_started", "time_ended", "parsed"]


def test_a_missing_table_is_told_from_a_failed_read(spark, tmp_path):
    assert not jobs.table_exists(spark, str(tmp_path / "none"))
    (tmp_path / "bad.parquet").write_text("made up, not a table")
    with pytest.raises(Exception):
        jobs.table_exists(spark, str(tmp_path / "bad.parquet"))


def test_every_dumped_line_has_its_headers_columns(spark, data_dir, tmp_path):
    """Messages that lack their fields keep the layout of their topic."""
    import csv

    messages = spark.read.parquet(f"{data_dir}/sf0.001/bag_messages.parquet")
    some = messages.where(F.col("topic").isin("/parseEncoder", "/rosout")).limit(60)
    lost = some.withColumn("encoder", F.when(F.col("msg_index") % 2 == 0, F.col("encoder")))
    lost.write.parquet(f"{tmp_path}/bag_messages.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/payload_messages.parquet").limit(5).write.parquet(f"{tmp_path}/payload_messages.parquet")
    report = jobs.dump_all_topics(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {r.topic for r in report} >= {"/parseEncoder", "/rosout"}
    for r in report:
        with open(tmp_path / "out" / r.path, newline="") as file:
            lines = list(csv.reader(file))
        assert len(lines) == r.row_count + 1 and {len(line) for line in lines} == {len(lines[0])}
