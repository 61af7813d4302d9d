"""CSV dump parsing and typed reads, on small dumps built here."""

from __future__ import annotations

import os
import tempfile

from sensorlake.plans import csv_jobs


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, content string")


def test_exported_text_keeps_its_outer_spaces(spark):
    from sensorlake.sinks.csv_files import csv_line

    frame = spark.createDataFrame([("  T ", 1)], "mode string, n int")
    assert frame.select(csv_line(["mode", "n"])).first()[0] == "  T ,1"


def test_a_second_append_repeats_no_id(spark, data_dir, tmp_path):
    work = str(tmp_path)
    for _ in range(2):
        report = csv_jobs.load_csv_to_table(spark, f"{data_dir}/sf0.001", work).groupBy("target_table").sum("rows_appended").collect()
    appended = {table: n for table, n in report if n}
    assert appended
    for table, n in appended.items():
        ids = sorted(r.id for r in spark.read.parquet(f"{work}/tables/{table}").select("id").collect())
        assert ids == list(range(1, 2 * n + 1))
