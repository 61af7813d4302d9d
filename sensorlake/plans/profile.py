"""Recording profiles: topics, fields, message rates, previews, routing, load sizes.

These read the envelope columns only (recording, position, topic, type,
record time), so the scans prune the wide message structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.operators.stats import consecutive_gaps, consecutive_pairs, exact_median
from sensorlake.sources.tables import all_envelopes, distinct_envelopes, distinct_messages, read_table
from sensorlake.specs import DEFAULT_TOPICS, LIDAR_TABLES, REGISTERED, ROUTES

# Rows of each recording and topic shown by the preview.
PREVIEW_ROWS = 3

# A gap between consecutive messages of a topic longer than this many median gaps is a dropout.
DROPOUT_FACTOR = 5.0


def routes_frame(spark: SparkSession) -> DataFrame:
    """The routing registry as a frame ``(topic, table_name)`` (a fixed 14-row literal)."""
    return spark.createDataFrame(list(ROUTES), "topic string, table_name string")


def distinct_topics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct topics of each recording with their first position and first-seen order."""
    env = all_envelopes(spark, root)
    first = env.groupBy("bag_file_name", "topic").agg(F.min("msg_index").alias("first_msg_index"))
    w = Window.partitionBy("bag_file_name").orderBy("first_msg_index")
    return first.withColumn("topic_order", F.rank().over(w).cast("int"))


def topic_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level field names per recording and topic, taken from the last message."""
    bm = read_table(spark, root, "bag_messages")
    return bm.groupBy("bag_file_name", "topic").agg(F.max_by("field_names", "msg_index").alias("field_names"))


def topic_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per recording and topic: message type, count and frequency (1 / median record-time gap)."""
    msgs = distinct_envelopes(spark, root)
    keys = ["bag_file_name", "topic"]
    base = msgs.groupBy(*keys).agg(F.min("msg_type").alias("msg_type"),
                                   F.count(F.lit(1)).alias("message_count"))
    # The gaps feed three selection rounds: checkpoint them once to the shared folder.
    gaps = consecutive_gaps(msgs, keys, "record_time_ns").checkpoint()
    med = exact_median(gaps, keys, "gap")
    out = base.join(med, keys, "left")
    freq = F.when(F.col("median") > 0, F.lit(1e9) / F.col("median"))
    return out.select(*keys, "msg_type", "message_count", freq.alias("frequency_hz"))


def recording_dropouts(spark: SparkSession, root: str, factor: float = DROPOUT_FACTOR) -> DataFrame:
    """Per recording and registered topic, every gap between consecutive record times over ``factor`` median gaps.

    A sensor that stops publishing for a while shows as one long gap in its
    topic; comparing with the topic's own median gap in the same recording
    makes one threshold fit a 1 Hz and a 50 Hz sensor alike.  Gaps are taken in
    record-time order over distinct messages; a topic whose median gap is 0
    (or that has a single message) has no dropouts.  Returns the gap's end
    points, its length, the median and their ratio.
    """
    keys = ["bag_file_name", "topic"]
    bm = read_table(spark, root, "bag_messages").where(F.col("topic").isin(list(DEFAULT_TOPICS)))
    msgs = distinct_messages(bm, "topic", "record_time_ns")
    # The pairs feed the median's three selection rounds and the final filter: checkpoint them once.
    pairs = consecutive_pairs(msgs, keys, "record_time_ns").withColumn(
        "gap", F.col("value") - F.col("previous")).checkpoint()
    med = exact_median(pairs, keys, "gap")
    long_gaps = pairs.join(med, keys).where(
        (F.col("median") > 0) & (F.col("gap").cast("double") > F.lit(factor) * F.col("median")))
    return long_gaps.select(*keys, F.col("previous").alias("gap_start_ns"), F.col("value").alias("gap_end_ns"),
                            F.col("gap").alias("gap_ns"), F.col("median").alias("median_gap_ns"),
                            (F.col("gap") / F.col("median")).alias("gap_ratio"))


def preview_rows(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` messages of each recording and topic.

    ``row_number() <= n`` lets Spark keep only the first ``n`` rows of each
    group in every task before the shuffle, so a long recording sends ``n``
    rows per task, not all of its rows.  Both message tables number their messages
    themselves; of equal numbers the sensor message comes first.
    """
    tables = [distinct_messages(read_table(spark, root, t).withColumn("_table", F.lit(i)), "topic", "record_time_ns", "_table")
              for i, t in enumerate(("bag_messages", "payload_messages"))]
    msgs = tables[0].unionByName(tables[1])
    w = Window.partitionBy("bag_file_name", "topic").orderBy("msg_index", "_table")
    ranked = msgs.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= n).select("bag_file_name", "topic", "msg_index", "position",
                                                       "record_time_ns")


def route_topics(spark: SparkSession, root: str) -> DataFrame:
    """Each topic found in recordings with its target table, or NULL and ``registered`` false."""
    msgs = distinct_envelopes(spark, root)
    counts = msgs.groupBy("topic").agg(F.count(F.lit(1)).alias("message_count"))
    routed = counts.join(F.broadcast(routes_frame(spark)), "topic", "left")
    return routed.select("topic", "table_name", F.col("table_name").isNotNull().alias("registered"),
                         "message_count")


def filter_topics(spark: SparkSession, root: str, topics=DEFAULT_TOPICS) -> DataFrame:
    """Distinct messages on the topic list (exact names), before any decoding."""
    bm = read_table(spark, root, "bag_messages").where(F.col("topic").isin(list(topics)))
    return distinct_messages(bm, "topic")


# Topics the envelope reader returns by default: the registered ones plus the LiDAR packets.
READ_TOPICS = DEFAULT_TOPICS + tuple(t for t, _ in LIDAR_TABLES)


def read_bag(spark: SparkSession, root: str, topics=READ_TOPICS) -> DataFrame:
    """One envelope row per distinct message on ``topics``, with the header stamp."""
    env = distinct_envelopes(spark, root, "header", topics=topics)
    return env.select("bag_file_name", "msg_index", "topic", "msg_type", "record_time_ns",
                      F.col("header.stamp.secs").alias("secs"), F.col("header.stamp.nsecs").alias("nsecs"))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and stored columns per recording and target table, and tables fed per recording."""
    bm = read_table(spark, root, "bag_messages").where(F.col("topic").isin(list(DEFAULT_TOPICS)))
    msgs = distinct_messages(bm, "topic")
    tables = spark.createDataFrame([(s.topic, s.table, len(s.stored_columns)) for s in REGISTERED],
                                   "topic string, table_name string, column_count int")
    counts = (msgs.join(F.broadcast(tables), "topic")
              .groupBy("bag_file_name", "table_name", "column_count")
              .agg(F.count(F.lit(1)).alias("row_count")))
    w = Window.partitionBy("bag_file_name")
    return counts.select("bag_file_name", "table_name", "row_count", "column_count",
                         F.count(F.lit(1)).over(w).cast("int").alias("tables_handled"))


# ---- reference SQL (DuckDB) ------------------------------------------------------------------

_ENVELOPES_SQL = """SELECT bag_file_name, msg_index, topic, msg_type, record_time_ns FROM bag_messages
UNION ALL SELECT bag_file_name, msg_index, topic, msg_type, record_time_ns FROM payload_messages"""

_DISTINCT_ENVELOPES_SQL = """SELECT * FROM (SELECT bag_file_name, msg_index, topic, msg_type, record_time_ns
  FROM bag_messages QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1) b
UNION ALL
SELECT * FROM (SELECT bag_file_name, msg_index, topic, msg_type, record_time_ns
  FROM payload_messages QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1) p"""

FIRST_SEEN_TOPICS_SQL = f"""WITH f AS (SELECT bag_file_name, topic, min(msg_index) AS first_msg_index
  FROM ({_ENVELOPES_SQL}) e GROUP BY bag_file_name, topic)
SELECT bag_file_name, topic, first_msg_index,
  CAST(rank() OVER (PARTITION BY bag_file_name ORDER BY first_msg_index) AS INTEGER) AS topic_order FROM f"""

LAST_FIELD_NAMES_SQL = """SELECT bag_file_name, topic, arg_max(field_names, msg_index) AS field_names
FROM bag_messages GROUP BY bag_file_name, topic"""

TOPIC_RATES_SQL = f"""WITH e AS ({_DISTINCT_ENVELOPES_SQL}),
g AS (SELECT bag_file_name, topic,
  record_time_ns - lag(record_time_ns) OVER (PARTITION BY bag_file_name, topic ORDER BY record_time_ns) AS gap FROM e),
m AS (SELECT bag_file_name, topic, median(gap) AS med FROM g WHERE gap IS NOT NULL GROUP BY bag_file_name, topic),
b AS (SELECT bag_file_name, topic, min(msg_type) AS msg_type, count(*) AS message_count FROM e
  GROUP BY bag_file_name, topic)
SELECT b.bag_file_name, b.topic, b.msg_type, b.message_count,
  CASE WHEN m.med > 0 THEN CAST(1e9 AS DOUBLE) / m.med END AS frequency_hz
FROM b LEFT JOIN m USING (bag_file_name, topic)"""

FIRST_THREE_MESSAGES_SQL = f"""SELECT bag_file_name, topic, msg_index, position, record_time_ns FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY bag_file_name, topic ORDER BY msg_index) AS INTEGER) AS position
  FROM ({_DISTINCT_ENVELOPES_SQL}) e) r WHERE position <= 3"""

_ROUTES_VALUES = ", ".join(f"('{t}', '{n}')" for t, n in ROUTES)

TOPIC_ROUTES_SQL = f"""WITH c AS (SELECT topic, count(*) AS message_count FROM ({_DISTINCT_ENVELOPES_SQL}) e
  GROUP BY topic)
SELECT c.topic, r.table_name, r.table_name IS NOT NULL AS registered, c.message_count
FROM c LEFT JOIN (VALUES {_ROUTES_VALUES}) r(topic, table_name) USING (topic)"""

_DEFAULT_TOPICS_LIST = ", ".join(f"'{t}'" for t in DEFAULT_TOPICS)

DEFAULT_TOPIC_MESSAGES_SQL = f"""SELECT bag_file_name, msg_index, topic FROM bag_messages
WHERE topic IN ({_DEFAULT_TOPICS_LIST}) QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1"""

_READ_TOPICS_LIST = ", ".join(f"'{t}'" for t in READ_TOPICS)

ENVELOPES_ON_TOPICS_SQL = f"""SELECT * FROM (
  SELECT bag_file_name, msg_index, topic, msg_type, record_time_ns,
    struct_extract(struct_extract(header, 'stamp'), 'secs') AS secs,
    struct_extract(struct_extract(header, 'stamp'), 'nsecs') AS nsecs FROM bag_messages
  WHERE topic IN ({_READ_TOPICS_LIST}) QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1) b
UNION ALL
SELECT * FROM (
  SELECT bag_file_name, msg_index, topic, msg_type, record_time_ns,
    struct_extract(struct_extract(header, 'stamp'), 'secs'), struct_extract(struct_extract(header, 'stamp'), 'nsecs')
  FROM payload_messages
  WHERE topic IN ({_READ_TOPICS_LIST}) QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1) p"""

_TABLE_COLUMNS_VALUES = ", ".join(f"('{s.topic}', '{s.table}', {len(s.stored_columns)})" for s in REGISTERED)

LOAD_SIZES_SQL = f"""WITH c AS (SELECT m.bag_file_name, t.table_name, t.column_count, count(*) AS row_count
  FROM ({DEFAULT_TOPIC_MESSAGES_SQL}) m JOIN (VALUES {_TABLE_COLUMNS_VALUES}) t(topic, table_name, column_count)
  USING (topic) GROUP BY m.bag_file_name, t.table_name, t.column_count)
SELECT bag_file_name, table_name, row_count, CAST(column_count AS INTEGER) AS column_count,
  CAST(count(*) OVER (PARTITION BY bag_file_name) AS INTEGER) AS tables_handled FROM c"""

_DEFAULT_TOPIC_LIST = ", ".join(f"'{t}'" for t in DEFAULT_TOPICS)

MEDIAN_GAP_DROPOUTS_SQL = f"""WITH e AS (SELECT bag_file_name, msg_index, topic, record_time_ns FROM bag_messages
  WHERE topic IN ({_DEFAULT_TOPIC_LIST}) QUALIFY row_number() OVER (PARTITION BY bag_file_name, msg_index) = 1),
g AS (SELECT bag_file_name, topic, record_time_ns AS t,
  lag(record_time_ns) OVER (PARTITION BY bag_file_name, topic ORDER BY record_time_ns) AS prev FROM e),
m AS (SELECT bag_file_name, topic, median(t - prev) AS med FROM g WHERE prev IS NOT NULL GROUP BY bag_file_name, topic)
SELECT bag_file_name, topic, prev AS gap_start_ns, t AS gap_end_ns, t - prev AS gap_ns, med AS median_gap_ns,
  (t - prev) / med AS gap_ratio
FROM g JOIN m USING (bag_file_name, topic)
WHERE prev IS NOT NULL AND med > 0 AND CAST(t - prev AS DOUBLE) > 5.0 * med"""
