"""Pack token pieces into as few fixed-length sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` of them.  So the plan is made
on counts per length, whose size does not depend on the number of documents: pieces over a third of the capacity are
matched greedily, at most two to a sequence, and the shorter ones go where they fit best.
Every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored
from sensorlake.llm.token_cache import WordEncoder

SALTS = 64


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Runs (length, first rank, pieces per sequence, first sequence, offset) and the number of sequences.

    A bin class is a number of equal sequences: [count, gap, runs], where a run (length, first rank, per sequence, offset)
    takes consecutive ranks.  Filling part of a class splits it in two.
    """
    left, rank = dict(counts), defaultdict(int)
    by_gap: dict[int, list[list]] = defaultdict(list)
    gaps: list[int] = []

    def put(count: int, gap: int, runs: list) -> None:
        if count:
            if not by_gap[gap]:
                insort(gaps, gap)
            by_gap[gap].append([count, gap, runs])

    def add(runs: list, gap: int, length: int, count: int, each: int) -> tuple[int, list]:
        """Put ``each`` pieces of a length into each of ``count`` sequences."""
        runs = [*runs, (length, rank[length], each, capacity - gap)]
        rank[length] += count * each
        left[length] -= count * each
        return gap - length * each, runs

    large = sorted(x for x in counts if 3 * x > capacity and counts[x])
    for a in reversed(large):
        while left[a]:
            fits = bisect_left(large, capacity - a + 1) - 1
            while fits >= 0 and (not left[large[fits]] or large[fits] > a or (large[fits] == a and left[a] < 2)):
                fits -= 1
            if fits < 0:
                n = left[a]
                put(n, *add([], capacity, a, n, 1))
            elif (b := large[fits]) == a:
                n = left[a] // 2
                put(n, *add([], capacity, a, n, 2))
            else:
                n = min(left[a], left[b])
                gap, runs = add([], capacity, a, n, 1)
                put(n, *add(runs, gap, b, n, 1))

    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = capacity // length
                if n := left[length] // each:
                    put(n, *add([], capacity, length, n, each))
                else:
                    put(1, *add([], capacity, length, 1, left[length]))
                continue
            gap = gaps[at]
            count, _, runs = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps.pop(at)
            each = gap // length
            n = min(count, left[length] // each)
            rest = min(left[length] - n * each, each) if n < count else 0
            after = [(r[0], r[1] + n * r[2], *r[2:]) for r in runs]
            if n:
                put(n, *add(runs, gap, length, n, each))
            if rest:
                put(1, *add(after, gap, length, 1, rest))
                after = [(r[0], r[1] + r[2], *r[2:]) for r in after]
            put(count - n - bool(rest), gap, after)

    out, sequence = [], 0
    for gap in gaps:
        for count, _, runs in by_gap[gap]:
            out += [(length, first, each, sequence, offset) for length, first, each, offset in runs]
            sequence += count
    return sorted(out), sequence


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``items`` plus ``sequence_id`` and ``offset``: no sequence holds over ``capacity``, offsets have no gap.

    Lengths must lie between 1 and ``capacity``.  ``items`` is stored, so it should be narrow.  The driver sees counts per
    length and salt only: at most ``capacity`` * 64 numbers.
    """
    import numpy as np

    salted = stored(items.withColumn("__at", F.monotonically_increasing_id()), "packing-items").withColumn("__salt", F.pmod("__at", F.lit(SALTS)))
    counted = salted.groupBy(F.col(length).alias("length"), "__salt").agg(F.count(F.lit(1)).alias("n")).toPandas()
    counted = counted.sort_values(["length", "__salt"])
    runs, _ = plan_sequences({int(k): int(v) for k, v in counted.groupby("length")["n"].sum().items()}, capacity)
    table = np.array(runs, dtype=np.int64).reshape(-1, 5)
    before = np.zeros((capacity + 1, SALTS), dtype=np.int64)
    before[counted["length"].to_numpy(dtype=int), counted["__salt"].to_numpy(dtype=int)] = (counted.groupby("length")["n"].cumsum() - counted["n"]).to_numpy()
    plan = salted.sparkSession.sparkContext.broadcast((table, before))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, salt: pd.Series, nth: pd.Series) -> pd.DataFrame:
        table, before = plan.value
        n, s = lengths.to_numpy(dtype=np.int64), salt.to_numpy(dtype=np.int64)
        rank = before[n, s] + nth.to_numpy(dtype=np.int64) - 1
        # Runs are sorted by length, then rank; one number holds both.
        high = np.int64(1) << 50
        run = table[np.searchsorted(table[:, 0] * high + table[:, 1], n * high + rank, side="right") - 1]
        sequence, inside = np.divmod(rank - run[:, 1], run[:, 2])
        return pd.DataFrame({"sequence_id": run[:, 3] + sequence, "offset": run[:, 4] + inside * n})

    nth = F.row_number().over(Window.partitionBy(length, "__salt").orderBy("__at"))
    return (salted.withColumn("__nth", nth).withColumn("__place", place(length, "__salt", "__nth"))
            .select(*[c for c in items.columns if c not in ("sequence_id", "offset")], "__place.sequence_id", "__place.offset"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's ids and an end id, whole or cut into pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  Only a document longer than ``capacity`` is cut; its first piece is the short one.
    NULL and empty texts are one piece with the end id alone.
    """
    import pyarrow as pa

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder.load(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows: list[tuple] = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    starts = [0, *range(n % capacity or capacity, n, capacity)]
                    rows += [(doc_id, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                                                 names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """The place of every piece of every document, with the CRC-32 of its ids."""
    pieces = token_pieces(docs, tokenizer, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)
