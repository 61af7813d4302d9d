"""Raw CSV dumps and bags: one set of tables, audits and offline conversion, on small inputs made up here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import csv_jobs, jobs
from sensorlake.sinks.csv_files import write_text_files
from sensorlake.sinks.tables import read_stored

BAG, OTHER = "van_1.bag", "van_2.bag"
S, NS = 1_714_521_600, 1_714_521_600_000_000_000

ENCODER = "rosbagTimestamp,secs,nsecs,mode,C1,C2,C3,C4,P1,E1," + ",".join(
    f"err_{e}" for e in ("wrong_element_length", "bad_element_structure", "failed_time", "bad_uppercase_character", "bad_lowercase_character", "bad_character"))
VTG = "Time,header.seq,header.stamp.secs,header.stamp.nsecs,header.frame_id,SpdOverGrndKmph,TrueTrack,MagTrack,SpdOverGrndKnots"
GGA = "rosbagTimestamp,secs,nsecs,GPSSecs,GPSMicroSecs,Latitude,Longitude,Altitude,GeoSep,NavMode,NumOfSats,HDOP,AgeOfDiff,LockStatus,BaseStationID"


def encoder_line(t: int, c1="5", mode="T") -> str:
    return f"{NS + t},{S},{t},{mode},{c1},2,3,4,5,6,0,0,0,0,0,0"


def fix_line(t: int, station: str) -> str:
    return f"{NS + t},{S},{t},{S},0,41.5,-77.5,300,1.5,1,12,0.8,1,2,{station}"


FILES = {
    # A blank line, an unreadable count, a repeated row.
    "csv/van_1/_slash_parseEncoder.csv": [ENCODER, encoder_line(1), encoder_line(2, "9"), "," * 15, encoder_line(3, "many"), encoder_line(1)],
    "bagpy/van_1/GPS_SparkFun_Front_VTG.csv": [VTG, f"{S}.000000001,1,{S},1,front,NULL,1.5,2.5,nan", f"{S}.000000002,2,,,front,7,1.5,2.5,3.5"],
    # The same file in both layouts: the legacy one counts.
    "csv/van_2/_slash_GPS_SparkFun_Front_VTG.csv": ["rosbagTimestamp,secs,nsecs,TrueTrack,MagTrack,SpdOverGrndKnots,SpdOverGrndKmph", f"{NS},{S},0,1,2,3,4"],
    "bagpy/van_2/GPS_SparkFun_Front_VTG.csv": [VTG, f"{S}.5,1,{S},1,front,1,1,1,1", f"{S}.6,1,{S},1,front,1,1,1,1"],
    "csv/van_2/_slash_GPS_SparkFun_Front_GGA.csv": [GGA, fix_line(9, '"""WEST"""'), fix_line(5, "EAST"), fix_line(7, "")],
    "csv/van_2/_slash_GPS_SparkFun_RearLeft_GGA.csv": [GGA, fix_line(6, "NORTH"), fix_line(8, "EAST")],
    # Lacks a registered column; has no data; is no raw dump of a registered topic.
    "csv/van_2/_slash_parseTrigger.csv": ["rosbagTimestamp,secs,nsecs,mode", f"{NS},{S},0,T"],
    "csv/van_2/_slash_parseEncoder.csv": [ENCODER],
    "csv/van_2/_slash_rosout.csv": ["rosbagTimestamp,secs,nsecs", f"{NS},{S},0"],
}


@pytest.fixture(scope="module")
def made_up(spark, data_dir, tmp_path_factory):
    """Dumps as listed above beside two recordings; the encoder and speed messages of the first agree in part with its dumps."""
    root = str(tmp_path_factory.mktemp("dumps"))
    spark.createDataFrame([(p, "\r\n".join(lines) + "\r\n") for p, lines in FILES.items()], "path string, content string").write.parquet(f"{root}/topic_csv_files.parquet")
    schema = spark.read.parquet(f"{data_dir}/sf0.001/bag_messages.parquet").schema
    errors = {f"err_{e}": 0 for e in ("wrong_element_length", "bad_element_structure", "failed_time", "bad_uppercase_character", "bad_lowercase_character", "bad_character")}

    def message(bag, index, topic, t, secs=S, **fields):
        row = dict.fromkeys(schema.names) | {"bag_file_name": bag, "msg_index": index, "topic": topic, "msg_type": "x", "record_time_ns": NS + t, "field_names": []}
        stamp = None if secs is None else {"seq": 1, "stamp": {"secs": secs, "nsecs": t}, "frame_id": "f"}
        return row | {"header": stamp} | fields

    def encoder(index, t, c1):
        return message(BAG, index, "/parseEncoder", t, encoder={"mode": "T", "C1": c1, "C2": 2, "C3": 3, "C4": 4, "P1": 5, "E1": 6} | errors)

    def speed(bag, index, t, kmph, knots, secs=S):
        return message(bag, index, "/GPS_SparkFun_Front_VTG", t, secs, vtg={"TrueTrack": 1.5, "MagTrack": 2.5, "SpdOverGrndKnots": knots, "SpdOverGrndKmph": kmph})

    rows = [encoder(1, 1, 5), encoder(1, 1, 5), encoder(2, 2, 8), encoder(3, 4, None), speed(BAG, 4, 1, None, float("nan")),
            speed(BAG, 5, 2, 7.0, 3.5, None), speed(BAG, 6, 3, 8.0, 4.5), speed(OTHER, 1, 3, 1.0, 1.0)]
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/bag_messages.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/payload_messages.parquet").limit(0).write.parquet(f"{root}/payload_messages.parquet")
    spark.createDataFrame([(f"/s/{b}", b, 1) for b in (BAG, OTHER)], "path string, file_name string, size_bytes bigint").write.parquet(f"{root}/bag_listing.parquet")
    return root


def test_bags_and_dumps_fill_the_same_tables(spark, made_up, tmp_path):
    warehouse, out = str(tmp_path / "warehouse"), str(tmp_path / "out")
    report = sorted(map(tuple, csv_jobs.load_bags_and_csvs(spark, made_up, warehouse, out).collect()))
    assert [(r[0], *r[2:5]) for r in report] == [
        # The repeated line of a dump is a row of its own. The bag's speeds without a value or a stamp are rejected.
        (BAG, "encoder", "csv", 3), (BAG, "gps_spark_fun_front_vtg", "bag", 1), (OTHER, "gps_spark_fun_front_gga", "csv", 2),
        (OTHER, "gps_spark_fun_front_vtg", "csv", 1), (OTHER, "gps_spark_fun_rear_left_gga", "csv", 2)]
    for r in report:
        assert len((tmp_path / "out" / r[5]).read_text().splitlines()) == r[4] + 1
    assert sorted(map(tuple, csv_jobs.load_bags_and_csvs(spark, made_up, warehouse).collect())) == report
    for kind in ("encoder", "vtg", "gga"):
        ids = read_stored(spark, f"{warehouse}/tables/{kind}").select("table_name", "id")
        assert ids.count() == ids.distinct().count()
    for dimension, key in (("bag_files", "bag_files_id"), ("base_station_messages", "id")):
        names = spark.read.parquet(f"{warehouse}/{dimension}")
        assert names.count() == names.select(key).distinct().count()
    rejected = spark.read.parquet(f"{warehouse}/quarantine").groupBy("source", "table_name").agg(F.sort_array(F.collect_list(F.array_join("rules", " "))).alias("r")).collect()
    assert {(r.source, r.table_name): r.r for r in rejected} == {
        ("bag", "encoder"): ["not_null:c1"], ("bag", "gps_spark_fun_front_vtg"): ["not_null:ros_publish_time", "not_null:spdovergrndkmph"],
        ("csv", "encoder"): ["cast:c1 not_null:c1"], ("csv", "gps_spark_fun_front_gga"): ["not_null:base_station_messages_id"]}


def test_a_reload_clears_what_it_does_not_write_again(spark, made_up, tmp_path):
    """A recording whose messages were withdrawn loses its old rows, stored and rejected, and their folders."""
    warehouse, names = str(tmp_path / "warehouse"), spark.createDataFrame([(BAG,), (OTHER,)], "bag_file_name string")
    jobs.load_recordings(spark, made_up, warehouse, names)
    bag_id = spark.read.parquet(f"{warehouse}/bag_files").where(F.col("bag_file_name") == BAG).first().bag_files_id
    folders = [f"{warehouse}/tables/encoder/table_name=encoder/bag_files_id={bag_id}", f"{warehouse}/quarantine/source=bag/table_name=encoder/bag_files_id={bag_id}"]
    assert all(map(os.path.isdir, folders))
    root = str(tmp_path / "later")
    spark.read.parquet(f"{made_up}/bag_messages.parquet").where(F.col("topic") != "/parseEncoder").write.parquet(f"{root}/bag_messages.parquet")
    spark.read.parquet(f"{made_up}/payload_messages.parquet").write.parquet(f"{root}/payload_messages.parquet")
    jobs.load_recordings(spark, root, warehouse, names)
    assert not any(map(os.path.exists, folders))
    assert read_stored(spark, f"{warehouse}/tables/vtg").count() == 2


def test_a_file_in_parts_equals_one_written_whole(spark, tmp_path):
    rows = [(f"d/{name}.csv", "h", i * 3, f"{name}{i}") for name, n in (("long", 50), ("short", 2)) for i in range(n)]
    lines = spark.createDataFrame(rows, "path string, header_key string, seq bigint, line string").repartition(5)
    texts = []
    for size in (1 << 20, 7):
        out = tmp_path / str(size)
        report = write_text_files(spark, lines, str(out), {"h": "v"}, str(tmp_path / f"work{size}"), positions_per_part=size)
        assert sorted(map(tuple, report.collect())) == [("d/long.csv", 50, "written"), ("d/short.csv", 2, "written")]
        texts.append([(out / "d" / f).read_text() for f in sorted(f for f in os.listdir(out / "d") if not f.startswith("."))])
    assert texts[0] == texts[1] == ["v\n" + "".join(f"long{i}\n" for i in range(50)), "v\nshort0\nshort1\n"]


def test_dumps_without_data_append_nothing(spark, tmp_path):
    from sensorlake.specs import BY_TABLE

    header = ",".join(BY_TABLE["encoder"].stored_columns)
    rows = [("export/v/_slash_parseEncoder.csv", header), ("export/w/_slash_parseEncoder.csv", "id,bag_files_id\n")]
    spark.createDataFrame(rows, "path string, content string").write.parquet(f"{tmp_path}/topic_csv_files.parquet")
    assert sorted(map(tuple, csv_jobs.load_csv_to_table(spark, str(tmp_path)).collect())) == [(rows[0][0], "encoder", "appended", 0), (rows[1][0], "encoder", "rejected", 0)]
