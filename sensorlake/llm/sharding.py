"""Contiguous shards of near-equal byte size.

Rows are put in order, each partition's bytes are added up, a running sum of those
few totals gives every row its place on one global byte axis, and the axis is
cut at equal distances.  Only the per-partition totals meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps a row's place in its partition in the low 33 bits


def balanced_shards(df: DataFrame, n_shards: int, order_by: str, size: Column) -> DataFrame:
    """Every row of ``df`` plus ``size``, ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in its shard).

    A row goes where the middle of its bytes falls, so a shard misses the equal
    share by at most one row at each end.  Shards follow ``order_by`` (NULL first);
    rows that tie are split freely, so one repeated value cannot overload a task.
    A NULL size counts as 0; where all sizes are 0, every row is in shard 0.  An
    empty frame gives an empty result.  Input columns named ``size``, ``shard`` or
    ``slot`` are replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    ordered = (
        df.select(row.alias("row"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"), F.col(order_by).alias("key"),
                  F.monotonically_increasing_id().alias("tie"))
        .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie")
        .select("row", "size", F.monotonically_increasing_id().alias("at"))
        .withColumn("part", F.shiftright("at", _POSITION_BITS))
        .checkpoint()
    )
    in_order = Window.orderBy("part")
    totals = (
        ordered.groupBy("part").agg(F.sum("size").alias("part_size"), F.count(F.lit(1)).alias("part_rows"))
        .select("part",
                (F.sum("part_size").over(in_order) - F.col("part_size")).alias("size_before"),
                (F.sum("part_rows").over(in_order) - F.col("part_rows")).alias("rows_before"),
                F.sum("part_size").over(Window.partitionBy()).alias("total"))
    )
    # One row per partition of the frame: its size is bounded by the session's partition count.
    within = Window.partitionBy("part").orderBy("at")
    middle = (2 * (F.col("size_before") + F.sum("size").over(within)) - F.col("size")).cast("decimal(38,0)")
    cut = F.when(F.col("total") > 0, F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / (2 * F.col("total"))))).otherwise(0)
    placed = (
        ordered.join(F.broadcast(totals), "part")
        .withColumn("shard", cut.cast("int"))
        .withColumn("place", F.col("rows_before") + F.col("at").bitwiseAND((1 << _POSITION_BITS) - 1))
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    kept = [F.col(f"row.`{c}`").alias(c) for c in df.columns if c not in ("size", "shard", "slot")]
    return placed.join(F.broadcast(first), "shard").select(*kept, "size", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard below ``path``, rows in slot order within each file."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
