"""Order statistics that stay exact without gathering a group into one task.

``consecutive_pairs`` pairs each value with the previous one in sort order
within a group and ``consecutive_gaps`` takes their difference.
``exact_median`` selects the middle values of each group by three rounds of
radix histograms (bits 40-62, 20-39, 0-19 of a non-negative ``bigint``): each
round is a grouped count over the rows that still match the chosen prefix,
and the ordered window that locates the wanted rank runs over histogram
buckets, at most 2^20 per group in the last two rounds, never over the rows
themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the time chunks used to cut long groups when computing gaps (2^32 ns, about 4.3 s).
GAP_CHUNK_NS = 1 << 32

# (shift, bits) of the three radix rounds over a non-negative 63-bit value.
_RADIX_ROUNDS = ((40, 23), (20, 20), (0, 20))


def consecutive_pairs(df: DataFrame, group_cols: list[str], value_col: str,
                      chunk: int = GAP_CHUNK_NS) -> DataFrame:
    """``group_cols + [previous, value]``: each value with its predecessor in ascending value order.

    A group is cut into chunks of ``chunk`` value units; values are compared
    with their predecessor inside the chunk, and the first value of a chunk
    with the greatest value of the nearest earlier non-empty chunk (found on
    the small per-chunk summary).  The first value of a group has no pair.
    """
    keyed = df.select(*group_cols, value_col, F.floor(F.col(value_col) / F.lit(chunk)).cast("bigint").alias("_c"))
    per_chunk = keyed.groupBy(*group_cols, "_c").agg(F.max(value_col).alias("_cmax"))
    w_chunks = Window.partitionBy(*group_cols).orderBy("_c")
    prev_chunk = per_chunk.select(*group_cols, "_c", F.lag("_cmax").over(w_chunks).alias("_prev_max"))
    w_rows = Window.partitionBy(*group_cols, "_c").orderBy(value_col)
    with_prev = keyed.join(prev_chunk, [*group_cols, "_c"]).select(
        *group_cols, F.coalesce(F.lag(value_col).over(w_rows), F.col("_prev_max")).alias("previous"),
        F.col(value_col).alias("value"))
    return with_prev.where(F.col("previous").isNotNull())


def consecutive_gaps(df: DataFrame, group_cols: list[str], value_col: str, chunk: int = GAP_CHUNK_NS) -> DataFrame:
    """``group_cols + [gap]``: each value minus its predecessor in ascending value order."""
    pairs = consecutive_pairs(df, group_cols, value_col, chunk)
    return pairs.select(*group_cols, (F.col("value") - F.col("previous")).alias("gap"))


def _select_ranks(values: DataFrame, group_cols: list[str], value_col: str, targets: DataFrame) -> DataFrame:
    """Values at 0-based ranks ``k`` of each ``(group, q)`` in ``targets``; returns ``group, q, value``."""
    keys = [*group_cols, "q"]
    state = targets.select(*keys, F.col("k").cast("bigint").alias("_k"), F.lit(0).cast("bigint").alias("_prefix"))
    for shift, bits in _RADIX_ROUNDS:
        high = F.shiftright(F.col(value_col), shift + bits) if shift + bits < 63 else F.lit(0).cast("bigint")
        bucket = F.shiftright(F.col(value_col), shift).bitwiseAND(F.lit((1 << bits) - 1))
        rows = values.select(*group_cols, high.alias("_high"), bucket.alias("_b"))
        matched = rows.join(state, [*group_cols], "inner").where(F.col("_high") == F.col("_prefix"))
        hist = matched.groupBy(*keys, "_k", "_prefix", "_b").agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
        chosen = hist.where((F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_before") + F.col("_n")))
        state = chosen.select(*keys, (F.col("_k") - F.col("_before")).alias("_k"),
                              (F.shiftleft(F.col("_prefix"), bits) + F.col("_b")).alias("_prefix"))
    return state.select(*keys, F.col("_prefix").alias("value"))


def exact_median(values: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """``group_cols + [median]`` of non-negative ``bigint`` values; the mean of the middle two when even."""
    counts = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    targets = (counts.select(*group_cols, F.lit("lo").alias("q"), F.floor((F.col("_n") - 1) / 2).alias("k"))
               .unionByName(counts.select(*group_cols, F.lit("hi").alias("q"), F.floor(F.col("_n") / 2).alias("k"))))
    picked = _select_ranks(values, group_cols, value_col, targets)
    return picked.groupBy(*group_cols).agg(F.avg(F.col("value").cast("double")).alias("median"))
