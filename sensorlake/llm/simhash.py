"""Near-duplicate groups from 64-bit SimHash fingerprints, without comparing all pairs.

Two fingerprints that differ in at most r bits meet in the middle: each can reach a common variant by
flipping at most r/2 bits.  Fingerprints are shuffled on their variants and those that collide are
verified.  Variants of all 64 bits number 2,081 for r = 4, so each half of the
fingerprint is treated by itself first: two fingerprints within r bits have a half within r/2 bits, and
flipping r/4 bits there takes 66 variants.  Where many fingerprints share such a variant, comparing
them pairwise would not scale; those send out their 64-bit variants instead, where all that
meet are within r bits of the common variant's centre and link in a chain.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import content_keys, stored

# A bucket is compared pair by pair up to this size, plus what chance alone puts into it.
SMALL_BUCKET = 4


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _masks(bits: range, flips: int) -> list[int]:
    """All numbers with at most ``flips`` of the given bits set."""
    return [_signed(sum(1 << b for b in chosen)) for n in range(flips + 1) for chosen in combinations(bits, n)]


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text as a signed 64-bit number: a bit is set if over half the shingle hashes have it.

    A-Z are lower-cased, words are split at ASCII white space.  A text of fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    import numpy as np
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    votes, n = np.zeros(64, dtype=np.int64), len(words) - k + 1
    spans = zip(starts[:n].tolist(), ends[k - 1:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), dtype="<u8", count=n)
    for i in range(0, n, 1 << 16):  # a long text does not need all its bits in memory at once
        votes += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, content keys of id and text, and ``fingerprint`` (bigint) of every row."""
    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in text], dtype="int64")

    key, key2 = content_keys("doc_id", "text")
    return docs.select("doc_id", key.alias("text_key"), key2.alias("text_key2"), of("text").alias("fingerprint"))


def linked_fingerprints(prints: DataFrame, max_bits: int = 4, small_bucket: int = SMALL_BUCKET) -> DataFrame:
    """Edges (``a``, ``b``), a < b, that join every two distinct fingerprints within ``max_bits`` bits, directly or by a chain.

    ``prints`` has one column ``f`` of distinct values and must be cheap to read again.  Every edge is itself within ``max_bits``, which must be even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that two fingerprints can meet halfway")
    halves = [range(0, 32), range(32, 64)]
    flips = (max_bits // 2 + 1) // 2
    by_chance = prints.count() * len(_masks(halves[0], flips)) / 2 ** 32
    large = small_bucket + round(8 * by_chance)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    variants = []
    for half, bits in enumerate(halves):
        keep = _signed(sum(1 << b for b in bits))
        flipped = F.col("f").bitwiseAND(F.lit(keep)).bitwiseXOR(F.col("mask"))
        masks = F.array(*[F.lit(m).cast("long") for m in _masks(bits, flips)])
        variants.append(prints.select("f", F.explode(masks).alias("mask")).select("f", F.lit(half).cast("byte").alias("half"), flipped.alias("v")))
    all_variants = variants[0].unionByName(variants[1])
    # Counted where they lie, so the variants are shuffled once and only colliding ones are kept.
    n = F.count(F.lit(1)).over(Window.partitionBy("half", "v"))
    members = stored(all_variants.withColumn("n", n).filter("n > 1"), "simhash-members")
    pairs = members.filter("n = 2").groupBy("half", "v").agg(F.min("f").alias("a"), F.max("f").alias("b")).select("a", "b").filter(apart <= max_bits)
    members = members.filter("n > 2")
    small = members.filter(F.col("n") <= large)
    few = (small.withColumnRenamed("f", "a").join(small.select("half", "v", F.col("f").alias("b")), ["half", "v"])
           .filter("a < b").select("a", "b").filter(apart <= max_bits))
    # Two fingerprints may differ by max_bits in a crowded half, so their whole ball is sent out: at most
    # 2,081 distinct fingerprints (for max_bits 4) can share one 64-bit variant.
    balls = F.array(*[F.lit(m).cast("long") for m in _masks(range(64), max_bits // 2)])
    crowded = members.filter(F.col("n") > large).select("f").distinct()
    met = crowded.select("f", F.explode(balls).alias("mask")).select("f", F.col("f").bitwiseXOR(F.col("mask")).alias("v"))
    many = met.select(F.col("f").alias("b"), F.min("f").over(Window.partitionBy("v")).alias("a")).filter("a <> b").select("a", "b")
    return pairs.unionByName(few).unionByName(many).distinct()


def components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Connected components of edges (``a``, ``b``): every node ``f`` with the smallest node ``root`` it can reach.

    Large-star and small-star steps in turn, each a grouped minimum and a join; the edges of each round are stored.
    """
    now = stored(edges.select("a", "b"), "component-edges")
    seen = None
    for _ in range(max_rounds):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Every edge now points from the larger node to a smaller one.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(low.select("a", F.col("m").alias("b")))
        now = stored(small.filter("a <> b").distinct(), "component-edges")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("f"), F.col("b").alias("root"))
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def grouped_fingerprints(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``fingerprints`` of all rows with the least fingerprint of their group (``root``) and its least ``doc_id`` (``component_id``)."""
    prints = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    groups = stored(prints.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("least")), "simhash-groups")
    roots = components(linked_fingerprints(groups.select("f"), max_bits))
    by_root = groups.join(roots, "f", "left").withColumn("root", F.coalesce("root", "f"))
    named = by_root.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = by_root.join(named, "root").select(F.col("f").alias("fingerprint"), "root", "component_id")
    return prints.join(stored(ids, "simhash-components"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` linked to it.

    Equal fingerprints are linked; texts without words (NULL, empty) share fingerprint 0 and are linked like any other.
    Every row of the input has its row, repeated ones too; ``component_id`` is NULL only if no member has an id.
    """
    return grouped_fingerprints(docs, shingle_words, max_bits).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest ``doc_id``, with all its columns."""
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "text_key2")
    first = grouped_fingerprints(docs, shingle_words, max_bits).groupBy("root").agg(F.min(rank).alias("first"))
    chosen = stored(first.select(F.col("first.text_key").alias("__first"), F.col("first.text_key2").alias("__first2")), "simhash-kept")
    key, key2 = content_keys("doc_id", "text")
    # There are about as many keys as documents, so they are never broadcast.
    kept = docs.withColumns({"__key": key, "__key2": key2}).join(chosen.hint("merge"), (F.col("__key") == F.col("__first")) & (F.col("__key2") == F.col("__first2")), "left_semi")
    # Repeated rows have equal keys; one of them stays.
    nth = F.row_number().over(Window.partitionBy("__key", "__key2").orderBy("doc_id"))
    return kept.withColumn("__nth", nth).filter("__nth = 1").drop("__key", "__key2", "__nth")
