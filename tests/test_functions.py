"""Column functions: names and paths, times, scan-array text, points."""

from __future__ import annotations

import math
import struct

from pyspark.sql import functions as F

from sensorlake.functions import geo, names, times


def test_strip_quotes_and_paths(spark):
    rows = [('""RIDGE"', "mapping_van_2024-05-01-00-00-00_0.bag", "/camera_left/image_color/compressed"),
            ("O'Brien Field  ", "mapping_van_2024-05-01-00-00-00_10.bag", "/camera_left/image_color/compressed"),
            ('"a"b"', "data.bag", "/parseEncoder")]
    df = spark.createDataFrame(rows, "s string, bag string, topic string")
    out = df.select(names.strip_quotes("s").alias("x"), names.strip_quotes(names.strip_quotes("s")).alias("xx"),
                    names.export_path("bag", "topic").alias("p"), names.is_camera_recording("bag").alias("cam"),
                    names.flattened_topic_file("bag", "topic").alias("f")).collect()
    assert [r.x for r in out] == ["RIDGE", "O'Brien Field  ", 'a"b']
    assert all(r.x == r.xx for r in out)
    assert out[0].p == "mapping_van_2024-05-01-00-00-00_0/_slash_camera_left_slash_image_color_slash_compressed.csv"
    assert out[1].p.endswith(".txt") and out[1].cam
    assert out[2].p == "data/_slash_parseEncoder.csv"
    assert out[0].f == "mapping_van_2024-05-01-00-00-00_0/camera_left-image_color-compressed.csv"


def test_bag_file_rule(spark):
    rows = [(".bag",), ("data.bag",), ("x.BAG",), ("x.bag.active",), ("notes.txt",)]
    got = [r[0] for r in spark.createDataFrame(rows, "n string").select(names.is_bag_file("n")).collect()]
    assert got == [False, True, False, False, False]


def test_stamp_timestamp_ignores_session_zone(spark):
    df = spark.createDataFrame([(1714521602, 549931282)], "s bigint, n bigint")
    seen = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        seen.append(df.select(times.stamp_to_timestamp_ntz("s", "n").cast("string")).first()[0])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seen == ["2024-05-01 00:00:02.549931"] * 3


def test_geo_point_range_and_wkt(spark):
    rows = [(-78.1, 41.2), (181.0, 41.2), (float("nan"), 1.0), (None, 1.0), (-0.0001234, 0.5)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    out = df.select(geo.geo_point("lon", "lat").alias("p")).select("p", geo.point_wkt("p").alias("w")).collect()
    assert out[1].p is None and out[2].p is None and out[3].p is None
    lon, lat = out[4].w[len("POINT("):-1].split(" ")
    assert float(lon) == -0.0001234 and float(lat) == 0.5
    assert math.isclose(out[0].p.lon, -78.1)


def test_nanoseconds_are_truncated_to_microseconds(spark):
    """As doubles, the last of these would round up."""
    times_ns = [0, 999, 1_714_521_661_172_272_000, 1_714_521_661_172_272_999]
    frame = spark.createDataFrame([(t,) for t in times_ns], "t bigint")
    assert [r[0] for r in frame.select(F.unix_micros(times.ns_to_timestamp("t"))).collect()] == [t // 1000 for t in times_ns]
