"""Operators that split hot groups, checked against brute force on small rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.operators import keys, stats
from sensorlake.operators.joins import asof_latest, within_radius
from sensorlake.functions.geo import EARTH_RADIUS_M


def test_exact_median_matches_numpy(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("hot", 3001), ("even", 10), ("one", 1), ("two", 2), ("big", 500)):
        for _ in range(n):
            rows.append((g, rng.choice([rng.randrange(0, 50), rng.randrange(0, 1 << 45), 1 << 40])))
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r["g"]: r["median"] for r in stats.exact_median(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        want = float(np.median([v for k, v in rows if k == g]))
        assert math.isclose(got[g], want, rel_tol=0, abs_tol=1e-6), (g, got[g], want)


def test_consecutive_gaps_across_chunks(spark):
    rng = random.Random(3)
    rows = [("a", rng.randrange(0, 10_000)) for _ in range(400)] + [("b", 5), ("b", 5), ("c", 9)]
    df = spark.createDataFrame(rows, "g string, t bigint")
    got = sorted((r["g"], r["gap"]) for r in stats.consecutive_gaps(df, ["g"], "t", chunk=97).collect())
    want = []
    for g in ("a", "b", "c"):
        vals = sorted(t for k, t in rows if k == g)
        want += [(g, b - a) for a, b in zip(vals, vals[1:])]
    assert got == sorted(want)


def test_row_ids_do_not_depend_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROW_ID_CHUNK", 8)
    rows = [(b, i) for b in (3, 1, 2) for i in range(0, 100, 3)]
    df = spark.createDataFrame(rows, "bag_files_id int, msg_index bigint")
    want = {(b, i): n + 1 for n, (b, i) in enumerate(sorted(rows))}
    for parts in (1, 7):
        got = {(r[0], r[1]): r[2] for r in keys.assign_row_ids(df.repartition(parts), start=0)
               .select("bag_files_id", "msg_index", "id").collect()}
        assert got == want
    later = keys.assign_row_ids(df, start=len(rows)).agg(F.min("id"), F.max("id")).first()
    assert tuple(later) == (len(rows) + 1, 2 * len(rows))


def test_first_seen_numbering(spark):
    # Made-up station names, one of them differing only in case.
    rows = [("b", 1, 10, "A"), ("b", 2, 20, "B"), ("b", 3, 30, "A"), ("b", 4, 40, "a"), ("b", 5, 50, "O'Hare")]
    df = spark.createDataFrame(rows, "bag_file_name string, msg_index bigint, record_time_ns bigint, "
                                     "base_station_name string")
    got = {r["base_station_name"]: r["id"] for r in keys.encode_first_seen(df).collect()}
    assert got == {"A": 1, "B": 2, "a": 3, "O'Hare": 4}


def test_new_keys_keep_existing_ids(spark):
    stored = spark.createDataFrame([("B", 7)], "base_station_name string, id int")
    cand = spark.createDataFrame([("A",), ("B",)], "base_station_name string")
    got = {r[0]: r[1] for r in keys.new_keys(stored, cand, "base_station_name", "id").collect()}
    assert got == {"A": 8}


def test_asof_latest_matches_brute_force(spark):
    rng = random.Random(11)
    fixes = [("r", i, rng.randrange(0, 5000)) for i in range(200)] + [("r", 900, 100), ("r", 901, 100)]
    scans = [("r", 1000 + i, rng.randrange(-100, 5200)) for i in range(300)] + [("r", 2000, 100), ("q", 2001, 50)]
    tol = 60
    left = spark.createDataFrame(scans, "g string, i bigint, t bigint")
    right = spark.createDataFrame([(g, i, t, float(i)) for g, i, t in fixes], "g string, i bigint, t bigint, x double")
    got = {r["i"]: r["match_i"] for r in asof_latest(left, right, "g", "t", "i", tol, ["x"]).collect()}
    for g, i, t in scans:
        cands = [(ft, fi) for fg, fi, ft in fixes if fg == g and t - tol <= ft <= t]
        assert got[i] == (max(cands)[1] if cands else None), (i, t)
    assert got[2000] == 901


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("centre", [(41.2, -78.1), (89.9995, 10.0), (0.0, 179.9995), (-60.0, -179.9999)])
def test_within_radius_matches_brute_force(spark, centre):
    rng = random.Random(5)
    lat0, lon0 = centre
    pts = []
    for i in range(600):
        lat = max(-90.0, min(90.0, lat0 + rng.uniform(-0.01, 0.01)))
        lon = lon0 + rng.uniform(-0.05, 0.05)
        lon = (lon + 180.0) % 360.0 - 180.0
        pts.append((i, lat, lon))
    points = spark.createDataFrame(pts, "i int, lat double, lon double")
    centres = spark.createDataFrame([("c", lat0, lon0)], "name string, c_lat double, c_lon double")
    got = {r["i"] for r in within_radius(points, centres, 500.0).collect()}
    want = {i for i, la, lo in pts if _haversine(la, lo, lat0, lon0) <= 500.0}
    assert got == want


def test_consecutive_pairs_keep_both_ends(spark):
    rng = random.Random(5)
    rows = [("a", rng.randrange(0, 5_000)) for _ in range(300)] + [("b", 7), ("b", 7), ("b", 900), ("c", 1)]
    df = spark.createDataFrame(rows, "g string, t bigint")
    got = sorted((r["g"], r["previous"], r["value"]) for r in stats.consecutive_pairs(df, ["g"], "t", chunk=61).collect())
    want = []
    for g in ("a", "b", "c"):
        vals = sorted(t for k, t in rows if k == g)
        want += [(g, a, b) for a, b in zip(vals, vals[1:])]
    assert got == sorted(want)
