"""The LiDAR database: reference SQL for its report, and the laws of its tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlake.plans import lidar_database as L
from tests.conftest import assert_same_rows


def test_report_matches_reference_sql(spark, sf001, duck):
    assert_same_rows(L.load_lidar_database(spark, sf001), duck.execute(L.LIDAR_LOADS_SQL))


def test_second_run_adds_nothing_and_rows_are_linked(spark, data_dir, tmp_path):
    parents = {"trips": {"vehicle_id": "vehicle"}, "bag_files": {"trips_id": "trips"}, "laser_parameters": {"sensors_id": "sensors"},
               "lidar2d": {"bag_files_id": "bag_files", "sensors_id": "sensors", "laser_parameters_id": "laser_parameters"},
               "lidar3d": {"bag_files_id": "bag_files", "sensors_id": "sensors"}, "vehicle": {}, "sensors": {}}
    seen = []
    for _ in range(2):
        report = L.load_lidar_database(spark, f"{data_dir}/sf0.001", str(tmp_path)).collect()
        tables = {t: spark.read.parquet(f"{tmp_path}/{t}") for t in [*parents, "quarantine"]}
        seen.append((sorted(map(str, report)), {t: d.count() for t, d in tables.items()}))
    assert seen[0] == seen[1]
    counts = seen[0][1]
    for table in ("lidar2d", "lidar3d"):
        assert counts[table] == sum(r.rows_loaded for r in report if r.table_name == table) > 0
    assert counts["quarantine"] == sum(r.rows_rejected for r in report)
    assert tables["lidar2d"].where(F.col("latitude").isNotNull()).count() == sum(r.rows_located for r in report)
    for table, links in parents.items():
        assert sorted(r.id for r in tables[table].select("id").collect()) == list(range(1, counts[table] + 1))
        for column, parent in links.items():
            assert tables[table].join(tables[parent].select(F.col("id").alias(column)), column, "left_anti").count() == 0
