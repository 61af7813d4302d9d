"""Small shared steps: intermediate tables in the shared work folder, and keys that name a row by its content."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files every executor sees, so a lost executor
    costs a re-read, and the planner knows the exact size before it picks a join.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_keys(*columns: str | Column) -> tuple[Column, Column]:
    """Two independent hashes (96 bits) of the columns: equal rows get equal keys, NULL included.

    Narrow decisions can be joined back to wide rows on these without a unique id.
    """
    return F.xxhash64(F.lit(1), *columns), F.hash(F.lit(2), *columns)


def without(df: DataFrame, rejected: DataFrame, *columns: str) -> DataFrame:
    """Rows of ``df`` whose content keys over ``columns`` are not in ``rejected``, a frame of the two keys.

    The number of rejected rows grows with the input, so both sides are shuffled on the keys whatever the size.
    """
    bad = stored(rejected, "rejected").toDF("__bad", "__bad2").hint("merge")
    key, key2 = content_keys(*columns)
    return df.join(bad, (key == F.col("__bad")) & (key2 == F.col("__bad2")), "left_anti")


def local_or_remote(path: str):
    """The file system and plain path of a folder name as Spark spells it (``file:/x``, ``hdfs://...``, ``/x``)."""
    from pyarrow import fs

    local = re.match(r"^(?:file:/*)?(/[^:]*)$", re.sub(r"^file:/+", "/", path))
    if local:
        return fs.LocalFileSystem(), local[1]
    return fs.FileSystem.from_uri(path)
