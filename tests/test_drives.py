"""Drive and session jobs: reference SQL on the given tables, and a plain search for the scan map."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import drives, sessions
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (drives.synchronize_sensors, drives.SENSOR_TIMELINE_SQL), (drives.vehicle_attitude, drives.ANTENNA_ATTITUDE_SQL),
    (drives.road_coverage, drives.MAPPED_ROAD_SQL), (sessions.merge_sessions, sessions.MERGED_SPLITS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, sf001, duck, query, sql):
    assert_same_rows(query(spark, sf001), duck.execute(sql))


def test_slices_of_time_change_nothing(spark, sf001, duck):
    assert_same_rows(drives.synchronize_sensors(spark, sf001, slice_ns=2_000_000_000), duck.execute(drives.SENSOR_TIMELINE_SQL))
    assert_same_rows(sessions.merge_sessions(spark, sf001, slice_ns=1_000_000_000), duck.execute(sessions.MERGED_SPLITS_SQL))


def test_sessions_hold_every_message_once_and_in_order(spark, data_dir, tmp_path):
    root, out = f"{data_dir}/sf0.001", str(tmp_path / "merged")
    report = sessions.merge_sessions(spark, root, out)
    stored = spark.read.parquet(out)
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("bag_messages", "payload_messages")]
    assert stored.count() == sum(t.select("bag_file_name", "msg_index").distinct().count() for t in tables) == report.agg(F.sum("message_count")).first()[0]
    per_session = stored.groupBy("session").agg(F.min("position"), F.max("position") + 1 - F.count_distinct("position"))
    assert {tuple(r)[1:] for r in per_session.collect()} == {(0, 0)}
    sensors = tables[0].where(F.col("scan").isNull())
    assert stored.where(F.col("data").isNull() & F.col("scan").isNull()).select(*sensors.columns).exceptAll(sensors).count() == 0


def test_split_names(spark):
    names = {"a_1.bag": ("a", 1), "a_b_007.bag": ("a_b", 7), "_0.bag": ("", 0), "a_1234567890.bag": ("a_1234567890.bag", 0),
             "a_1.bag\n": ("a_1.bag\n", 0), "a1.bag": ("a1.bag", 0), "a_1.BAG": ("a_1.BAG", 0)}
    found = spark.createDataFrame([(n,) for n in names], "name string").select("name", *sessions.session_of("name")).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == names


def test_scan_map_equals_placing_every_return(spark, sf001, duck):
    scans = duck.execute(f"""WITH s AS (SELECT DISTINCT ON (bag_file_name, msg_index) * FROM bag_messages WHERE topic = '{drives.SCAN_TOPIC}'),
      f AS (SELECT * FROM bag_messages WHERE topic = '{drives.FRONT_GGA}' AND NOT isnan(gga.Latitude) AND NOT isnan(gga.Longitude)),
      v AS (SELECT * FROM bag_messages WHERE topic = '{drives.FRONT_VTG}' AND isfinite(vtg.TrueTrack))
      SELECT s.scan, arg_max(f.gga, {{'t': f.record_time_ns, 'i': f.msg_index}}), arg_max(v.vtg, {{'t': v.record_time_ns, 'i': v.msg_index}})
      FROM s JOIN f ON f.bag_file_name = s.bag_file_name AND f.record_time_ns BETWEEN s.record_time_ns - 200000000 AND s.record_time_ns
      JOIN v ON v.bag_file_name = s.bag_file_name AND v.record_time_ns BETWEEN s.record_time_ns - 200000000 AND s.record_time_ns
      GROUP BY s.bag_file_name, s.msg_index, s.scan""").fetchall()
    cells = defaultdict(lambda: [0, set(), []])
    for k, (scan, fix, course) in enumerate(scans):
        needed = [scan[c] for c in ("angle_min", "angle_increment", "range_min", "range_max")]
        if None in needed:
            continue
        start, step, low, high = needed
        for i, r in enumerate(scan["ranges"] or []):
            if r is None or not math.isfinite(r) or not low <= r <= high:
                continue
            at = math.radians(course["TrueTrack"]) - (start + i * step)
            lat = fix["Latitude"] + math.degrees(r * math.cos(at) / 6371008.8)
            lon = fix["Longitude"] + math.degrees(r * math.sin(at) / (6371008.8 * math.cos(math.radians(fix["Latitude"]))))
            cell = cells[math.floor(lat * 100000), math.floor(lon * 100000)]
            cell[0] += 1
            cell[1].add(k)
            light = scan["intensities"] or []
            if i < len(light) and light[i] is not None and math.isfinite(light[i]):
                cell[2].append(light[i])
    assert cells
    assert_same_rows(drives.build_scan_map(spark, sf001), [(*c, n, len(s), sum(b) / len(b) if b else None) for c, (n, s, b) in cells.items()])
