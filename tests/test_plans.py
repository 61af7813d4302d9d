"""Plan checks: no Python in conformers, pruned reads, pushed filters."""

from __future__ import annotations

from sensorlake.plans import conformed, profile
from sensorlake.sinks import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conformers_run_without_python(spark, sf001):
    for fn in (conformed.conform_gps_gga, conformed.conform_laser_scan, conformed.conform_encoder):
        plan = _plan(fn(spark, sf001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_envelope_reads_prune_columns(spark, sf001):
    plan = _plan(profile.distinct_topics(spark, sf001))
    assert "ReadSchema: struct<bag_file_name:string,msg_index:bigint,topic:string>" in plan


def test_recording_read_prunes_partitions(spark, data_dir, tmp_path):
    rows = conformed.conform_encoder(spark, f"{data_dir}/sf0.001")
    tables.append_partitioned(rows, str(tmp_path / "encoder"))
    one = rows.agg({"bag_files_id": "min"}).first()[0]
    df = tables.read_where(spark, str(tmp_path / "encoder"), "bag_files_id", one)
    assert "PartitionFilters: [isnotnull(bag_files_id" in _plan(df)
    assert df.count() == rows.where(rows.bag_files_id == one).count() > 0


def test_recording_fixes_filter_the_message_scan(spark, sf001):
    """Only the recording's front fixes are read and decoded; no whole-table conform or write."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(conformed.recording_front_fixes(spark, sf001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    assert f"EqualTo(bag_file_name,{conformed.DEFAULT_RECORDING})" in plan
    assert "EqualTo(topic,/GPS_SparkFun_Front_GGA)" in plan
    assert "InsertIntoHadoopFsRelation" not in plan


def test_unknown_recording_has_no_fixes(spark, sf001):
    assert conformed.recording_front_fixes(spark, sf001, "no_such_recording.bag").count() == 0


def test_each_kind_deduplicates_only_its_own_topics(spark, sf001):
    """The topic filter of a kind sits below its deduplication, so each message is shuffled once."""
    from sensorlake.operators.conform import conform_all
    from sensorlake.sources.tables import read_table

    kinds = conform_all(read_table(spark, sf001, "bag_messages"), conformed.recordings(spark, sf001),
                        conformed.stations(spark, sf001))
    plan = _plan(kinds["encoder"])
    assert "/parseEncoder" in plan
    assert "/GPS_SparkFun_Front_GGA" not in plan


def test_dropouts_match_brute_force(spark, data_dir):
    """Long gaps per recording and topic, recomputed in plain Python from the Parquet rows."""
    import numpy as np
    import pyarrow.parquet as pq

    from sensorlake.specs import DEFAULT_TOPICS

    root = f"{data_dir}/sf0.001"
    seen, times = set(), {}
    for r in pq.read_table(f"{root}/bag_messages.parquet",
                           columns=["bag_file_name", "msg_index", "topic", "record_time_ns"]).to_pylist():
        key = (r["bag_file_name"], r["msg_index"])
        if r["topic"] not in DEFAULT_TOPICS or key in seen:
            continue
        seen.add(key)
        times.setdefault((r["bag_file_name"], r["topic"]), []).append(r["record_time_ns"])
    want = set()
    for (bag, topic), ts in times.items():
        ts.sort()
        gaps = [b - a for a, b in zip(ts, ts[1:])]
        if not gaps:
            continue
        med = float(np.median(gaps))
        want |= {(bag, topic, a, b) for a, b in zip(ts, ts[1:]) if med > 0 and b - a > 5 * med}
    got = {(r[0], r[1], r[2], r[3]) for r in profile.recording_dropouts(spark, root).collect()}
    assert got == want
    assert want, "the small tables should hold at least one dropout"
