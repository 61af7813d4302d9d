"""Table rules as data-quality operators.

Parquet enforces no constraint, so each rule becomes a column expression or
an anti-join that reports violations as rows.  Rules on one row are gathered
in a single pass into a sorted array of ``'<rule>:<column>'`` names, so a
validated load can split valid rows from rejected ones without re-reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.specs import TopicSpec

# Longest station name the station dimension stores.
STATION_NAME_LENGTH = 50
# Longest recording name the recordings dimension stores.
BAG_NAME_LENGTH = 50
# Longest LiDAR mount location the payload index stores.
LIDAR_LOCATION_LENGTH = 10

# Opt-in vocabularies for trip conditions (exact, case-sensitive).
CONDITION_VOCABULARIES = {
    "time_of_day": ("morning", "afternoon", "evening", "night"),
    "weather_condition": ("sunny", "cloudy", "rain", "snow", "fog"),
    "traffic_level": ("low", "moderate", "heavy"),
}


def trimmed_length(c) -> Column:
    """Character length after removing trailing spaces only."""
    col = F.col(c) if isinstance(c, str) else c
    return F.char_length(F.rtrim(col))


def not_null_rules(spec: TopicSpec) -> list[tuple[str, Column]]:
    return [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required_columns]


def length_rules(spec: TopicSpec, station_col: str | None = "base_station_name") -> list[tuple[str, Column]]:
    rules = [(f"length:{c}", trimmed_length(c) > F.lit(n)) for c, n in spec.lengths]
    if spec.station and station_col is not None:
        rules.append((f"length:{station_col}", trimmed_length(station_col) > F.lit(STATION_NAME_LENGTH)))
    return rules


def domain_rules(spec: TopicSpec, known_col: str = "_station_known",
                 station_col: str = "base_station_name") -> list[tuple[str, Column]]:
    """Station names must match a catalog station ignoring case; NULL passes."""
    if not spec.station:
        return []
    return [(f"domain:{station_col}", F.col(station_col).isNotNull() & ~F.col(known_col))]


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the rules a row breaks (empty when none)."""
    if not rules:
        return F.array().cast("array<string>")
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))


def with_station_known(rows: DataFrame, base_stations: DataFrame, station_col: str = "base_station_name",
                       known_col: str = "_station_known") -> DataFrame:
    """Flag rows whose station name equals a catalog station name ignoring case."""
    canon = base_stations.select(F.lower("base_station_name").alias("_canon")).distinct()
    joined = rows.join(canon, F.lower(F.col(station_col)) == F.col("_canon"), "left")
    return joined.withColumn(known_col, F.col("_canon").isNotNull()).drop("_canon")


def not_null_violations(conformed: DataFrame, spec: TopicSpec, table_name: Column) -> DataFrame:
    """``(table_name, bag_file_name, msg_index, rule, column_name)`` per NULL in a required column."""
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required_columns]
    return conformed.select(table_name.alias("table_name"), "bag_file_name", "msg_index",
                            F.lit("not_null").alias("rule"),
                            F.explode(F.array_compact(F.array(*flags))).alias("column_name"))


def length_violations(values: DataFrame, table_name: str, column_name: str, value_col: str,
                      max_length: int) -> DataFrame:
    """Distinct values of ``value_col`` longer than ``max_length`` once trailing spaces are removed."""
    v = values.select(F.col(value_col).alias("value")).where(F.col("value").isNotNull()).distinct()
    return v.where(trimmed_length("value") > F.lit(max_length)).select(
        F.lit(table_name).alias("table_name"), F.lit(column_name).alias("column_name"), "value",
        trimmed_length("value").cast("int").alias("length"), F.lit(max_length).alias("max_length"))


def duplicate_keys(df: DataFrame, table_name: str, key_col: str) -> DataFrame:
    """Key values held by more than one row; NULL never collides."""
    return (df.where(F.col(key_col).isNotNull())
            .groupBy(F.col(key_col).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.lit(key_col).alias("column_name"),
                    "key_value", "row_count"))


def orphans(child: DataFrame, child_name: str, key_col: str, parent: DataFrame, parent_key: str,
            count_col: str | None = None) -> DataFrame:
    """Child key values with no parent row, with the number of child rows holding each.

    ``count_col`` names a row identity to count distinctly (so a row that
    holds a value twice counts once); by default every child row counts.
    """
    keys = child.where(F.col(key_col).isNotNull())
    agg = F.countDistinct(count_col) if count_col else F.count(F.lit(1))
    counted = keys.groupBy(F.col(key_col).alias("key_value")).agg(agg.alias("row_count"))
    parents = parent.select(F.col(parent_key).alias("key_value")).distinct()
    missing = counted.join(parents, "key_value", "left_anti")
    return missing.select(F.lit(child_name).alias("child"), "key_value", F.col("row_count").cast("bigint"))


def vocabulary_violations(trips: DataFrame, vocabularies: dict = CONDITION_VOCABULARIES) -> DataFrame:
    """Trip condition values outside the opt-in vocabularies, with distinct trip counts."""
    parts = []
    for col, allowed in vocabularies.items():
        v = trips.select("trip_id", F.col(f"conditions.{col}").alias("value"))
        bad = v.where(F.col("value").isNotNull() & ~F.col("value").isin(list(allowed)))
        parts.append(bad.groupBy("value").agg(F.countDistinct("trip_id").alias("row_count"))
                     .select(F.lit("trips").alias("table_name"), F.lit(col).alias("column_name"),
                             "value", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
