"""Measures along a track of positions that may be too long for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import haversine_m

# Width of the time slices whose points one task orders (10 minutes).
SLICE_NS = 600_000_000_000


def finite(value: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(False))


def path_length(points: DataFrame, group_col: str, time_col: str, ties: list[str], slice_ns: int = SLICE_NS) -> DataFrame:
    """``(group_col, distance_m)``: great-circle distances between neighbouring points, added up per group.

    ``points`` has ``latitude`` and ``longitude`` and is ordered by ``time_col`` and ``ties``.  Points are ordered within
    slices of time only; the step over each border between slices comes from the last and first points of both.
    """
    order = [time_col, *ties]
    sliced = points.withColumn("_slice", F.floor(F.col(time_col) / F.lit(slice_ns)))
    before = Window.partitionBy(group_col, "_slice").orderBy(*order)
    step = haversine_m(F.lag("latitude").over(before), F.lag("longitude").over(before), "latitude", "longitude")
    at, when = F.struct("latitude", "longitude"), F.struct(*order)
    slices = sliced.withColumn("_step", step).groupBy(group_col, "_slice").agg(
        F.coalesce(F.sum("_step"), F.lit(0.0)).alias("_inside"), F.min_by(at, when).alias("_first"), F.max_by(at, when).alias("_last"))
    last = F.lag("_last").over(Window.partitionBy(group_col).orderBy("_slice"))
    border = haversine_m(last["latitude"], last["longitude"], F.col("_first.latitude"), F.col("_first.longitude"))
    return slices.withColumn("_border", F.coalesce(border, F.lit(0.0))).groupBy(group_col).agg(
        F.sum(F.col("_inside") + F.col("_border")).alias("distance_m"))
