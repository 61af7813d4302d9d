"""Joins Spark has no single operator for: as-of by time, within-radius, validity intervals.

All three are written as equi-joins or partitioned windows over bounded keys:

* ``asof_latest`` cuts time into buckets as wide as the tolerance; each
  right-side row is also copied into the next bucket, so the latest match for
  a left row lies in its own bucket.  The window over ``(group, bucket)``
  holds at most two buckets of rows, however long a recording is.
* ``within_radius`` puts points into grid cells of the radius' size and
  copies each (small, fixed) centre into the cells its circle can reach, then
  equi-joins on the cell and filters by haversine distance.
* ``as_of_interval`` turns a small versioned table into non-overlapping
  validity intervals and joins each row to the one interval holding it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import EARTH_RADIUS_M, haversine_m


def asof_latest(left: DataFrame, right: DataFrame, group_col: str, time_col: str, tie_col: str,
                tolerance: int, payload: list[str]) -> DataFrame:
    """For each left row, the right row of the same group with the greatest ``(time, tie)``
    not after the left row's time and at least ``time - tolerance``; NULL payload when none.

    ``left`` and ``right`` share ``group_col`` and ``time_col``; ``right``
    carries ``tie_col`` and the ``payload`` columns.  Returns the left columns
    plus ``payload`` (and ``tie_col`` prefixed ``match_``).
    """
    width = max(int(tolerance), 1)
    # Whole numbers only: nanosecond times are too long for exact division as doubles.
    bucket = F.col(time_col) - F.pmod(F.col(time_col), F.lit(width))
    left_cols = [c for c in left.columns]
    lb = left.select(*left_cols, bucket.alias("_bucket"),
                     F.lit(1).alias("_side"))
    rsel = right.select(group_col, time_col, F.col(tie_col).alias("_tie"), *payload)
    rb = rsel.select("*", bucket.alias("_home"))
    copies = rb.select("*", F.explode(F.array(F.col("_home"), F.col("_home") + width)).alias("_bucket")).drop("_home")
    copies = copies.select(*[F.col(c) for c in copies.columns], F.lit(0).alias("_side"))
    # Pad both sides to one schema: left columns NULL on right rows and vice versa.
    all_cols = list(dict.fromkeys([*left_cols, "_bucket", "_side", "_tie", *payload]))
    rows = _union_padded(lb, copies, all_cols)
    w = (Window.partitionBy(group_col, "_bucket").orderBy(time_col, "_side", "_tie")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    match = F.struct(F.col(time_col).alias("t"), F.col("_tie").alias("tie"), *[F.col(c) for c in payload])
    tagged = rows.withColumn("_m", F.last(F.when(F.col("_side") == 0, match), ignorenulls=True).over(w))
    found = tagged.where(F.col("_side") == 1)
    ok = F.col("_m").isNotNull() & (F.col("_m.t") >= F.col(time_col) - F.lit(tolerance))
    return found.select(*left_cols, F.when(ok, F.col("_m.tie")).alias(f"match_{tie_col}"),
                        *[F.when(ok, F.col(f"_m.{c}")).alias(c) for c in payload])


def _union_padded(a: DataFrame, b: DataFrame, cols: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in a.schema.fields}
    types.update({f.name: f.dataType for f in b.schema.fields if f.name not in types})

    def pad(df):
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in cols])

    return pad(a).unionByName(pad(b))


def within_radius(points: DataFrame, centres: DataFrame, radius_m: float, lat: str = "lat",
                  lon: str = "lon", centre_lat: str = "c_lat", centre_lon: str = "c_lon") -> DataFrame:
    """Pairs of point and centre rows whose haversine distance is at most ``radius_m``.

    ``centres`` is the small side (a fixed catalog); it is replicated into the
    grid cells its circle can reach, so the join is an equi-join on the cell.
    Adds ``distance_m``.
    """
    cell = math.degrees(radius_m / EARTH_RADIUS_M)
    n_lon = int(math.ceil(360.0 / cell))
    p = points.select("*", F.floor(F.col(lat) / F.lit(cell)).cast("bigint").alias("_clat"),
                      F.pmod(F.floor((F.col(lon) + F.lit(180.0)) / F.lit(cell)).cast("bigint"),
                             F.lit(n_lon)).alias("_clon"))
    # Longitude reach of the circle grows with latitude; beyond the poles' reach use every cell.
    coslat = F.cos(F.radians(F.least(F.lit(90.0), F.abs(F.col(centre_lat)) + F.lit(cell))))
    reach = F.when(coslat > F.lit(1e-9), F.ceil(F.lit(1.0) / coslat)).otherwise(F.lit(n_lon)).cast("int")
    reach = F.least(reach, F.lit(n_lon))
    home_lon = F.floor((F.col(centre_lon) + F.lit(180.0)) / F.lit(cell)).cast("bigint")
    home_lat = F.floor(F.col(centre_lat) / F.lit(cell)).cast("bigint")
    c = centres.select("*", home_lat.alias("_hlat"), home_lon.alias("_hlon"), reach.alias("_reach"))
    c = c.select("*", F.explode(F.sequence(F.col("_hlat") - 1, F.col("_hlat") + 1)).alias("_clat"))
    c = c.select("*", F.explode(F.sequence(-F.col("_reach"), F.col("_reach"))).alias("_dlon"))
    c = c.select(*[x for x in c.columns if x not in ("_dlon",)],
                 F.pmod(F.col("_hlon") + F.col("_dlon"), F.lit(n_lon)).alias("_clon"))
    c = c.drop("_hlat", "_hlon", "_reach").dropDuplicates()
    joined = p.join(c, ["_clat", "_clon"])
    d = haversine_m(F.col(lat), F.col(lon), F.col(centre_lat), F.col(centre_lon))
    return joined.withColumn("distance_m", d).where(F.col("distance_m") <= F.lit(radius_m)).drop("_clat", "_clon")


def validity_intervals(versions: DataFrame, key_col: str, from_col: str, id_col: str) -> DataFrame:
    """Non-overlapping ``[from, until)`` intervals per key: on equal ``from`` the least id wins."""
    first = versions.groupBy(key_col, from_col).agg(F.min(id_col).alias(id_col))
    w = Window.partitionBy(key_col).orderBy(from_col)
    return first.withColumn("_until", F.lead(from_col).over(w))


def as_of_interval(rows: DataFrame, intervals: DataFrame, key_col: str, time_col: str, from_col: str,
                   id_col: str) -> DataFrame:
    """Each row with the id of the interval of its key holding ``time_col`` (NULL when none)."""
    iv = intervals.select(F.col(key_col).alias("_ikey"), F.col(from_col).alias("_from"), "_until",
                          F.col(id_col).alias("_iid"))
    cond = ((F.col(key_col) == F.col("_ikey")) & (F.col(time_col) >= F.col("_from"))
            & (F.col("_until").isNull() | (F.col(time_col) < F.col("_until"))))
    return rows.join(iv, cond, "left").drop("_ikey", "_from", "_until").withColumnRenamed("_iid", id_col)
