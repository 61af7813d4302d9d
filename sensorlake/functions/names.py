"""Names and paths: station names, recording names, topics and file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.specs import CAMERA_NAME_LENGTH


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(name) -> Column:
    """Remove every leading and trailing double quote; nothing else changes."""
    return F.btrim(_c(name), F.lit('"'))


def is_bag_file(file_name) -> Column:
    """True for a file name ending in ``.bag`` (case-sensitive) that is not just ``.bag``."""
    c = _c(file_name)
    return c.endswith(".bag") & (F.length(c) > F.lit(4))


def is_camera_recording(bag_file_name, max_sensor_length: int = CAMERA_NAME_LENGTH) -> Column:
    """Camera recordings have names longer than ``max_sensor_length`` characters.

    The default deliberately counts sensor splits numbered 10 and up as camera
    recordings, as the original naming rule does; pass another length to change it.
    """
    return F.length(_c(bag_file_name)) > F.lit(max_sensor_length)


def bag_stem(bag_file_name) -> Column:
    """Recording name minus a final ``.bag`` suffix only."""
    return F.regexp_replace(_c(bag_file_name), r"\.bag$", "")


def topic_stem(topic) -> Column:
    """Topic as a file stem: every ``/`` becomes ``_slash_``."""
    return F.replace(_c(topic), F.lit("/"), F.lit("_slash_"))


def topic_from_path(path) -> tuple[Column, Column]:
    """``(stem, topic)`` of a per-topic CSV path: last element minus ``.csv``, ``_slash_`` as ``/``."""
    last = F.regexp_extract(_c(path), r"([^/]*)$", 1)
    stem = F.regexp_replace(last, r"\.csv$", "")
    return stem, F.replace(stem, F.lit("_slash_"), F.lit("/"))


def export_path(bag_file_name, topic) -> Column:
    """``<stem>/<topic with / as _slash_><ext>``; ``.txt`` for camera images, else ``.csv``."""
    ext = F.when(is_camera_recording(bag_file_name) & _c(topic).contains("/image"), F.lit(".txt")).otherwise(
        F.lit(".csv"))
    return F.concat(bag_stem(bag_file_name), F.lit("/"), topic_stem(topic), ext)


def flattened_topic_file(bag_file_name, topic) -> Column:
    """``<stem>/<topic without its leading /, other / as ->.csv`` for full topic dumps."""
    t = F.regexp_replace(_c(topic), r"^/", "")
    return F.concat(bag_stem(bag_file_name), F.lit("/"), F.replace(t, F.lit("/"), F.lit("-")), F.lit(".csv"))
