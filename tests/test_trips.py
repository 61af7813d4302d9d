"""Trip jobs: reference SQL on the given tables, and rules on small tables made up here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.tracks import path_length
from sensorlake.plans import catalog, conformed, custom_topics, trips
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query, sql", [
    (trips.trip_equipment, trips.TRIP_EQUIPMENT_SQL), (trips.post_trip_report, trips.AFTER_TRIP_SQL),
    (catalog.georeference_images, catalog.IMAGE_POSITIONS_SQL), (custom_topics.load_custom_topics, custom_topics.TEXT_TOPIC_LOADS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, sf001, duck, query, sql):
    assert_same_rows(query(spark, sf001), duck.execute(sql))


def test_path_length_carries_over_slices(spark):
    chosen = random.Random(2)
    points = [(g, chosen.randrange(50), i, 40 + chosen.random(), -77 + chosen.random()) for g in "ab" for i in range(40)] + [("c", 1, 1, 0.0, 0.0)]
    frame = spark.createDataFrame(points, "g string, t bigint, i int, latitude double, longitude double")
    expected = dict.fromkeys("abc", 0.0)
    ordered = sorted(points)
    for (g, *_, la, lo), (h, *_, lb, lp) in zip(ordered, ordered[1:]):
        if g == h:
            a, b, d, e = map(math.radians, (la, lb, lb - la, lp - lo))
            expected[g] += 2 * 6371008.8 * math.asin(math.sqrt(math.sin(d / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(e / 2) ** 2))
    for width in (1, 7, 1000):
        assert {r.g: r.distance_m for r in path_length(frame, "g", "t", ["i"], width).collect()} == pytest.approx(expected)


def test_custom_topics_are_stored_once(spark, data_dir, tmp_path):
    runs = [sorted(map(tuple, custom_topics.load_custom_topics(spark, f"{data_dir}/sf0.001", str(tmp_path)).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]
    for table in {r[2] for r in runs[0]}:
        for folder, at in (("custom_tables", 4), ("custom_quarantine", 5)):
            expected = sum(r[at] for r in runs[0] if r[2] == table)
            if expected:
                assert spark.read.parquet(f"{tmp_path}/{folder}/{table}").count() == expected


def test_trip_catalog_rules(spark, data_dir, tmp_path):
    """Made-up trips that break one rule each, beside sound ones."""
    root, out = str(tmp_path / "in"), str(tmp_path / "out")
    schema = spark.read.parquet(f"{data_dir}/sf0.001/trips.parquet").schema
    day = dt.date(2024, 5, 1)
    weather = {"time_of_day": "morning", "weather_condition": "rain", "had_extreme_weather": False, "road_wet": True, "traffic_level": "low",
               "road_work_level": "none", "weather_notes": None}

    def trip(trip_id, name, crew=(), planned=(), visited=(), date=day, **changed):
        return (trip_id, name, date, "van", [dict(zip(("first_name", "last_name", "drove"), m)) for m in crew], list(planned), list(visited), weather | changed, [], None)

    rows = [trip(1, "a", [("A", "B", None), ("A", "B", False), ("A", "B", True), ("C", "D", None), (None, "D", True), ("E" * 51, "F", True), ("G" * 50 + "  ", "H", False)],
                 ["EAST", "EAST", "east", None], ["EAST", "NO_ERROR", "A_STATION_NAME_OF_OVER_20"]),
            trip(2, "a", [("A", "B", True)], ["EAST"]),  # the name is stored already
            trip(3, "b" * 51, [], ["EAST"]), trip(4, "b", time_of_day="morning "), trip(5, "c", road_wet=None), trip(6, "d"),
            trip(7, "e", time_of_day="late afternoon"), trip(8, "f", weather_notes="n" * 51), trip(9, "g", date=day + dt.timedelta(1))]
    by_name = {f.name: f for f in schema.fields}
    order = ["trip_id", "trip_name", "trip_date", "vehicle_name", "crew", "stations_planned", "stations_visited", "conditions", "bag_file_names", "notes"]
    spark.createDataFrame([dict(zip(order, r)) for r in rows], schema).write.parquet(f"{root}/trips.parquet")
    assert set(order) == set(by_name)
    stations = [("EAST", 1.0), ("NO_ERROR", None), ("A_STATION_NAME_OF_OVER_20", 1.0)]
    frame = spark.createDataFrame(stations, "base_station_name string, altitude_std_dev double")
    others = ["latitude", "longitude", "altitude", "latitude_std_dev", "longitude_std_dev"]
    frame.select("*", *[F.lit(1.0).alias(c) for c in others], F.current_timestamp().alias("date_added")).write.parquet(f"{root}/base_stations.parquet")

    report = {r.trip_id: tuple(r)[1:] for r in trips.load_trip_catalog(spark, root, out).collect()}
    assert report == {1: (True, 2, 3, 1, 1, 4, "loaded"), 2: (False, 0, 1, 0, 0, 1, "rejected"), 3: (False, 0, 0, 0, 0, 1, "rejected"),
                      4: (True, 0, 0, 0, 0, 0, "loaded"), 5: (True, 0, 0, 0, 0, 0, "rejected"), 6: (True, 0, 0, 0, 0, 0, "shared"),
                      7: (True, 0, 0, 0, 0, 0, "rejected"), 8: (True, 0, 0, 0, 0, 0, "rejected"), 9: (True, 0, 0, 0, 0, 0, "loaded")}
    stored = {t: spark.read.parquet(f"{out}/{t}") for t in ("trips", "trip_members", "base_station_parameters", "trip_base_stations", "conditions", "quarantine")}
    assert {t: d.count() for t, d in stored.items()} == {"trips": 7, "trip_members": 2, "base_station_parameters": 1, "trip_base_stations": 2, "conditions": 3, "quarantine": 19}
    for table in ("trips", "trip_members", "trip_base_stations", "conditions"):
        assert sorted(r.id for r in stored[table].collect()) == list(range(1, stored[table].count() + 1))
    assert stored["trip_members"].join(stored["trips"], F.col("trip_id") == stored["trips"].id, "left_anti").count() == 0
    assert {(r.first_name.strip(), r.drove) for r in stored["trip_members"].collect()} == {("A", True), ("G" * 50, False)}


def test_read_table_where_reads_one_recording(spark, data_dir):
    found = conformed.read_table_where(spark, f"{data_dir}/sf0.001")
    assert "EqualTo(bag_file_name" in found._jdf.queryExecution().executedPlan().toString()
    assert found.columns == conformed.conform_encoder(spark, f"{data_dir}/sf0.001").columns
    assert conformed.read_table_where(spark, f"{data_dir}/sf0.001", "none.bag").count() == 0
