"""Field steps: flattening against a brute-force reading, alignment, projection and exact record times."""

from __future__ import annotations

import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorlake.operators.flatten import align_columns, leaf_paths, record_time_text
from sensorlake.plans import fields, jobs
from sensorlake.session import new_work_dir
from sensorlake.specs import KINDS, specs_of_kind


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _leaf(value, path):
    for part in path.split("."):
        if value is None:
            return None
        value = value[part]
    return value


def test_flatten_matches_brute_force(spark, small):
    """Every distinct sensor message, flattened in plain Python from the Parquet rows, equals the job's row."""
    rows = pq.read_table(f"{small}/bag_messages.parquet").to_pylist()
    structs = [k for k in KINDS if k in rows[0]]
    bm = spark.read.parquet(f"{small}/bag_messages.parquet")
    owners = {}
    for s in structs:
        for p in leaf_paths(bm.schema[s].dataType):
            owners.setdefault(p, []).append(s)
    expected = {}
    for r in rows:
        key = (r["bag_file_name"], r["msg_index"])
        if key in expected:
            continue
        flat = {"topic": r["topic"], "Time": Decimal(r["record_time_ns"]) / Decimal(10**9), "raw_text": r["raw_text"]}
        for p in ("seq", "stamp.secs", "stamp.nsecs", "frame_id"):
            flat[f"header.{p}"] = _leaf(r["header"], p)
        for p, ss in owners.items():
            flat[p] = next((_leaf(r[s], p) for s in ss if _leaf(r[s], p) is not None), None)
        expected[key] = flat
    bag_topics = sorted({v["topic"] for v in expected.values()})
    got = fields.flatten_topic(spark, small).where(F.col("topic").isin(bag_topics)).collect()
    sensor = {(r["bag_file_name"], r["msg_index"]): r.asDict() for r in got}
    assert len(sensor) == len(got)
    assert set(sensor) == set(expected)
    for key, want in expected.items():
        have = sensor[key]
        for col, value in want.items():
            assert _same(have[col], value), (key, col, have[col], value)


def test_flatten_keeps_every_payload_message(spark, small):
    pm = spark.read.parquet(f"{small}/payload_messages.parquet")
    flat = fields.flatten_topic(spark, small).where(F.col("topic").isin(
        [r[0] for r in pm.select("topic").distinct().collect()]))
    assert flat.count() == pm.select("bag_file_name", "msg_index").distinct().count()
    assert flat.where(F.col("`header.stamp.secs`").isNull()).count() == 0


def test_align_orders_columns_and_refuses_mismatch(spark):
    df = spark.createDataFrame([(1, "b", 2.0)], "msg_index bigint, b string, a double")
    assert align_columns(df, ["a", "b"], ("msg_index",)).columns == ["msg_index", "a", "b"]
    with pytest.raises(ValueError):
        align_columns(df, ["a", "b", "c"], ("msg_index",))
    with pytest.raises(ValueError):
        align_columns(df, ["a"], ("msg_index",))


def test_project_fields_nulls_unrecorded_fields(spark, small):
    """A value present in the struct but absent from the recorded field names is NULL."""
    bm = spark.read.parquet(f"{small}/bag_messages.parquet")
    gga = bm.where(F.col("gga").isNotNull())
    missing = gga.where(~F.array_contains("field_names", "HDOP")).select("bag_file_name", "msg_index").distinct()
    projected = fields.project_fields(spark, small)
    joined = projected.join(missing, ["bag_file_name", "msg_index"])
    assert joined.count() == missing.count()
    assert joined.where(F.col("HDOP").isNotNull()).count() == 0


def test_rename_uses_table_columns(spark, small):
    cols = fields.rename_columns(spark, small).columns
    assert cols[:5] == ["bag_file_name", "msg_index", "topic", "secs", "nsecs"]
    assert "encoder_mode" in cols and "mode" not in cols


@pytest.mark.parametrize("step", [fields.project_fields, fields.rename_columns, fields.align_columns])
def test_field_steps_take_every_registered_message(spark, small, step):
    messages = spark.read.parquet(f"{small}/bag_messages.parquet").select("bag_file_name", "msg_index", "topic").distinct()
    want = {k: messages.where(F.col("topic").isin([s.topic for s in specs_of_kind(k)])).count() for k in KINDS}
    assert all(want.values())
    assert {r.kind: r["count"] for r in step(spark, small).groupBy("kind").count().collect()} == want
    assert step(spark, small, "vtg").count() == want["vtg"]


def test_record_time_text_keeps_nine_decimals(spark):
    df = spark.createDataFrame([(1714521600120745457,), (5,), (1000000000,)], "record_time_ns bigint")
    got = [r[0] for r in df.select(record_time_text().cast("string")).collect()]
    assert got == ["1714521600.120745457", "0.000000005", "1.000000000"]


def test_dump_time_column_is_exact(spark, small):
    """The dumped ``Time`` text parses back to the recorded nanoseconds of each row."""
    out = new_work_dir(spark, "test-dump")
    report = jobs.dump_all_topics(spark, small, out)
    path = report.where(F.col("topic") == "/parseEncoder").select("path").first()[0]
    text = spark.read.text(f"{out}/{path}").collect()
    assert text[0][0].split(",")[0] == "Time"
    stamps = {int(Decimal(line[0].split(",")[0]) * 10**9) for line in text[1:]}
    bm = spark.read.parquet(f"{small}/bag_messages.parquet")
    rec = report.where(F.col("path") == path).select("bag_file_name").first()[0]
    want = {r[0] for r in bm.where((F.col("bag_file_name") == rec) & (F.col("topic") == "/parseEncoder"))
            .select("record_time_ns").collect()}
    assert stamps == want
