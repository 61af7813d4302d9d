"""Loading topics that users specify themselves, each into a table of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import conform as C
from sensorlake.operators.quality import broken_rules
from sensorlake.plans.conformed import RECORDINGS_SQL, recordings
from sensorlake.plans.jobs import clear_others, table_exists
from sensorlake.session import new_work_dir
from sensorlake.sinks.tables import replace_partitions, staged
from sensorlake.sources.tables import read_table
from sensorlake.specs import CustomTopicSpec

# Topics without a table of their own among the registered ones: their text and frame, both required.
TEXT_TOPICS = tuple(
    CustomTopicSpec(topic, table, (("message_text", "raw_text"), ("frame_id", "header.frame_id")), required=("message_text", "frame_id"))
    for topic, table in (("/rosout", "rosout"), ("/diagnostics", "diagnostics"), ("/imu/data", "imu"), ("/ntrip_client/rtcm", "ntrip")))


def load_custom_topics(spark: SparkSession, root: str, warehouse: str | None = None,
                       specs: tuple[CustomTopicSpec, ...] = TEXT_TOPICS) -> DataFrame:
    """Load each specified topic into ``custom_tables/<table>``; one report row per recording and table with messages.

    A message that lacks a required value goes to ``custom_quarantine/<table>`` with the rules it breaks.  A second
    run replaces the rows of every recording, so nothing is stored twice.
    """
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    run = new_work_dir(spark, "custom-topics")
    messages = read_table(spark, root, "bag_messages")
    recs = staged(recordings(spark, root), f"{run}/bag_files")
    report = None
    for spec in specs:
        rules = broken_rules([(f"not_null:{c}", F.col(c).isNull()) for c in spec.required])
        rows = staged(C.conform_custom(messages, spec, recs).withColumn("rules", rules), f"{run}/checked/{spec.table}")
        sound = F.size("rules") == 0
        for folder, part in (("custom_tables", rows.where(sound).drop("rules")), ("custom_quarantine", rows.where(~sound))):
            path = f"{warehouse}/{folder}/{spec.table}"
            exists = table_exists(spark, path)
            replace_partitions(part, path)
            if exists:
                clear_others(spark, path, recs, part, keys=["bag_files_id"])
        counts = rows.groupBy("bag_file_name", "bag_files_id").agg(
            F.count(F.lit(1)).alias("rows_routed"), F.count_if(sound).alias("rows_loaded"), F.count_if(~sound).alias("rows_rejected"))
        counts = counts.select("bag_file_name", "bag_files_id", F.lit(spec.table).alias("table_name"), "rows_routed", "rows_loaded", "rows_rejected")
        report = counts if report is None else report.unionByName(counts)
    return report


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

TEXT_TOPIC_LOADS_SQL = f"""WITH m AS (SELECT DISTINCT bag_file_name, msg_index,
  CASE topic {" ".join(f"WHEN '{s.topic}' THEN '{s.table}'" for s in TEXT_TOPICS)} END AS table_name,
  raw_text IS NULL OR header.frame_id IS NULL AS lacking FROM bag_messages)
SELECT bag_file_name, r.bag_files_id, table_name, count(*) AS rows_routed, count(*) FILTER (NOT lacking) AS rows_loaded,
  count(*) FILTER (lacking) AS rows_rejected
FROM m JOIN ({RECORDINGS_SQL}) r USING (bag_file_name) WHERE table_name IS NOT NULL GROUP BY ALL"""
