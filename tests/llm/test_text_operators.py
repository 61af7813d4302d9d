"""License scan, quality rules, SimHash groups and sharding against plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import license_scan, quality_rules, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard string, size string"
LOREM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega"

# Made-up rows: empty, NULL, repeated, tied and very long texts, with extra columns named like results.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "Released UNDER the MIT License. under the mit license", "CC BY-NC", "x cc by nc cc by nc\n\ncc by nc",
    "Apache License, Version 2.0", "apache license version 20", "under the Kt mit license", f"{LOREM} {LOREM} {LOREM}", f"{LOREM}\n{LOREM}\n \n \n{LOREM.upper()}",
    "a b c d e f g h i a b c d e f g h", "a a a a a a a a a a a a a a a a a a a a a a", "é ß 漢字 # * $ %", LOREM, LOREM, " ".join(f"w{i % 977}" for i in range(30_000)),
]


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    odd = [(None if i == 3 else 10_000_000 + i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else "s", 0, "x", "y", "z") for i, t in enumerate(ODD_TEXTS)]
    odd += [odd[-1], odd[5], odd[5]]
    extra = [F.lit("x").alias(c) for c in ("kept", "shard", "size")]
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("*", *extra).unionByName(spark.createDataFrame(odd, SCHEMA)).checkpoint()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def counted(rows):
    return Counter(tuple(r) for r in rows)


def test_licenses_equal_a_plain_search(docs, rows):
    want = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        found = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in found]
        want.append((doc_id, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))))
    got = license_scan.scan_licenses(docs)
    assert counted(got.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()) == counted(want)
    assert got.filter("score < 0 OR score > 1 OR (n_base > 0 AND score < 1)").count() == 0


def test_a_changed_notice_is_found_and_other_prose_is_not(spark):
    notice = next(t for t in license_scan.NOTICES if t.startswith("permission is hereby"))
    words = notice.split()
    changed = " ".join([*words[:9], "really", *words[9:20], *words[21:]])
    frame = spark.createDataFrame([(1, f"intro words {changed} more"), (2, " ".join(reversed(words))), (3, " ".join(words[:8]))], "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.n_base) for r in license_scan.scan_licenses(frame).collect()}
    assert got == {1: ("mit", 0), 2: ("", 0), 3: ("", 0)}


def test_neighbouring_licenses_are_told_apart(spark):
    header = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; {}version {} of the License, or"
    attribution = "This work is licensed under a Creative Commons Attribution"
    permission = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                  "files (the \"Software\"), to deal {} the Software without restriction")
    compliance = "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.{}"
    want = {
        "GNU General Public License version 2": "gpl-2", "GNU General Public License version 3": "gpl-3", "GNU General Public License version 1": "",
        "the General Public License, version 2": "gpl-2",
        "GNU General Public License version 2 or the GNU Lesser General Public License version 3": "gpl-2,lgpl",
        "GNU Lesser General Public License version 3": "lgpl", "GNU Affero General Public License version 3": "agpl",
        "GNU Library General Public License version 2": "lgpl",
        "GNU General Public License as published by the Free Software Foundation; either version 3": "gpl-3",
        header.format("", "either ", 2): "gpl-2", header.format("", "", 2): "gpl-2", header.format("", "either ", 3): "gpl-3",
        header.format("Lesser ", "either ", 3): "lgpl", header.format("Affero ", "either ", 3): "agpl",
        "Mozilla Public License Version 2.0": "mpl-2", "Mozilla Public License Version 1.1": "", "Eclipse Public License Version 2.0": "",
        f"{attribution}-NonCommercial 4.0": "cc-by-nc", f"{attribution}-Non-Commercial 4.0": "cc-by-nc",
        f"{attribution}-NoDerivs-NonCommercial 1.0": "cc-by-nc", f"{attribution} 4.0": "", f"{attribution}-ShareAlike 4.0": "", f"{attribution}-NoDerivs 4.0": "",
        permission.format("in"): "mit", permission.format("with"): "",
        compliance.format("apache.org/licenses/LICENSE-2.0"): "apache-2", compliance.format("osedu.org/licenses/LICENSE-2.0"): "",
        "This is free and unencumbered software released into the public domain": "unlicense",
        "This is free and open software released into the public domain": "",
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")).collect()
    assert {list(want)[r.doc_id]: r.labels for r in found} == want


def quality_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_measures_equal_plain_counts(docs, rows):
    got = quality_rules.apply_quality_rules(docs)
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert counted(got.select(*names).collect()) == counted((i, *quality_of(t)) for i, t in rows)
    assert got.filter("base_failed AND kept").count() == 0


def test_limits_follow_the_group(spark):
    """The same symbol rate is usual in one source and far out in another."""
    made = [(s * 1000 + i, " ".join(["word"[: 2 + (i + k) % 3] + str(k) for k in range(40)] + [f"#{k}" for k in range(n + i % 3)]), "en", f"s{s}") for s, n in ((0, 0), (1, 80)) for i in range(400)]
    made.append((9999, made[0][1] + " " + " ".join(f"#{k}" for k in range(80)), "en", "s0"))
    got = quality_rules.apply_quality_rules(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in got.filter("NOT kept").collect()] == [9999]


def plain_fingerprint(text):
    import xxhash
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(prints, bits=4):
    prints, root = sorted(set(prints)), {}
    for f in prints:
        if f in root:
            continue
        root[f], open_ = f, [f]
        while open_:
            a = open_.pop()
            for b in prints:
                if b not in root and (a ^ b).bit_count() <= bits:
                    root[b] = f
                    open_.append(b)
    return root


def test_simhash_groups_equal_all_pairs(docs, rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    root = plain_roots(f for _, f in prints)
    least = {}
    for i, f in prints:
        if i is not None:
            least[root[f]] = min(least.get(root[f], i), i)
    got = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert counted(got) == counted((i, f"{f:016x}", least.get(root[f])) for i, f in prints)


@pytest.mark.parametrize("large", [2, 32])
def test_crowded_variants_lose_no_link(spark, large):
    """Fingerprints scattered around a few centres, some of which share one half."""
    import random
    rng = random.Random(5)
    made = set()
    for _ in range(3):
        centre = rng.getrandbits(64)
        for _ in range(60):
            f = centre
            for b in rng.sample(range(32, 64), rng.randint(0, 5)) + rng.sample(range(32), rng.choice((0, 0, 1, 2))):
                f ^= 1 << b
            made.add(f)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    edges = simhash.linked_fingerprints(spark.createDataFrame([(signed(f),) for f in made], "f long"), 4, large)
    assert edges.filter("bit_count(a ^ b) > 4 OR a >= b").count() == 0
    got = {r.f: r.root for r in simhash.components(edges).collect()}
    groups = defaultdict(set)
    for f in made:
        groups[got.get(signed(f), signed(f))].add(f)
    want = defaultdict(set)
    for f, r in plain_roots(made).items():
        want[r].add(f)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_shards_are_contiguous_whole_and_even(docs, rows):
    got = sharding.balanced_shards(docs, 16, "doc_id", F.octet_length(F.coalesce("text", F.lit(""))) + 1).collect()
    assert counted((r.doc_id, r.text or "") for r in got) == counted(rows)
    got.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(s == list(range(len(s))) for s in slots.values())
    assert all(abs(sizes[k] - sum(sizes.values()) / 16) <= max(r["size"] for r in got) for k in range(16))


def test_one_repeated_key_is_still_split_evenly(spark):
    frame = spark.range(4000).select(F.lit(7).alias("doc_id"), F.lit("a").alias("text"))
    got = sharding.balanced_shards(frame, 4, "doc_id", F.lit(1)).groupBy("shard").count().collect()
    assert {r.shard: r["count"] for r in got} == dict.fromkeys(range(4), 1000)


def test_written_shards_hold_the_rows(spark, tmp_path):
    frame = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    sharding.write_shards(sharding.balanced_shards(frame, 4, "doc_id", F.lit(1)), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.shard, r.slot) for r in back.collect()} == {(i, i // 25, i % 25) for i in range(100)}


def test_no_documents_give_no_rows(empty):
    for of in (license_scan.scan_licenses, quality_rules.apply_quality_rules, simhash.near_duplicates, lambda d: sharding.balanced_shards(d, 16, "doc_id", F.lit(1))):
        assert of(empty).count() == 0
