"""Nearest vectors by inner product from a forest of random-projection trees.

Each tree halves the space again and again along the line between two random sample vectors.  A query
walks all trees through one shared priority queue that holds open branches by how far the query
lies on their wrong side, and visits the leaves that come out first.  Only vectors in visited leaves are compared, exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

BLOCK_ROWS = 20_000
# Pairs scored at once.
PAIRS = 1 << 16


class Forest:
    """Complete trees of equal depth: node i of a level-ordered tree has the children 2i + 1 and 2i + 2."""

    def __init__(self, sample, n_trees: int, depth: int, seed: int = 7):
        import numpy as np

        rng = np.random.default_rng(seed)
        inner = (1 << depth) - 1
        self.n_trees, self.depth, self.inner = n_trees, depth, inner
        self.lines = np.zeros((n_trees, inner, sample.shape[1]))
        self.cuts = np.zeros((n_trees, inner))
        for t in range(n_trees):
            members = {0: np.arange(len(sample))}
            for node in range(inner):
                rows = members.pop(node)
                a, b = sample[rng.choice(rows, 2)] if len(rows) else rng.normal(size=(2, sample.shape[1]))
                line = a - b if np.any(a != b) else rng.normal(size=sample.shape[1])
                line = line / np.linalg.norm(line)
                along = sample[rows] @ line
                cut = np.median(along) if len(rows) else 0.0
                self.lines[t, node], self.cuts[t, node] = line, cut
                members[2 * node + 1], members[2 * node + 2] = rows[along <= cut], rows[along > cut]

    def margins(self, vectors, t: int):
        return vectors @ self.lines[t].T - self.cuts[t]

    def leaves(self, vectors):
        """The leaf of every vector in every tree: shape (trees, vectors)."""
        import numpy as np

        out = np.zeros((self.n_trees, len(vectors)), dtype=np.int64)
        for t in range(self.n_trees):
            m = self.margins(vectors, t)
            for _ in range(self.depth):
                out[t] = 2 * out[t] + 1 + (m[np.arange(len(vectors)), out[t]] > 0)
        return out - self.inner

    def visits(self, vectors, n_leaves: int) -> Iterator[list[tuple[int, int]]]:
        """For every vector the (tree, leaf) pairs to look into, nearest first."""
        margins = [self.margins(vectors, t) for t in range(self.n_trees)]
        for i in range(len(vectors)):
            own = [m[i].tolist() for m in margins]
            queue, out = [(0.0, t, 0) for t in range(self.n_trees)], []
            while queue and len(out) < n_leaves:
                off, t, node = heapq.heappop(queue)
                while node < self.inner:
                    m = own[t][node]
                    near = 2 * node + 1 + (m > 0)
                    heapq.heappush(queue, (off + m * m, t, 4 * node + 3 - near))
                    node = near
                out.append((t, node - self.inner))
            yield out


def _distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Usable vectors, each once: ``v`` (number), ``vector``, ``ids`` (the k + 1 smallest with this vector), ``first_id``.

    A common vector cannot crowd a leaf this way, and its further ids could never be among the k nearest.
    """
    usable = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = vectors.filter(usable & F.col("vec_id").isNotNull()).distinct().withColumn("nth", nth).filter(F.col("nth") <= k + 1)
    grouped = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return stored(grouped.select(F.monotonically_increasing_id().alias("v"), F.transform("vector", lambda x: x.cast("double")).alias("vector"),
                                 "ids", F.col("ids")[0].alias("first_id")), "search-vectors")


def nearest(vectors: DataFrame, query_ids: DataFrame, k: int = 20, n_trees: int = 8, depth: int = 7, n_leaves: int = 112, sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows for every ``vec_id`` in ``query_ids``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``.  NULL, all-zero and non-finite vectors take no part, nor do vectors of another length than
    most.  Ties go to the smaller ``vec_id``; a query is never its own neighbour; rows with equal id and vector count once.
    The trees are fitted on about ``sample_rows`` vectors and then index all of them.
    """
    import numpy as np
    import pyarrow as pa

    given = vectors.select("vec_id", F.col("embedding").alias("vector"))
    sizes = given.filter("size(vector) > 0").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], empty)
    distinct = _distinct_vectors(given.filter(F.size("vector") == sizes.n), k)
    total = distinct.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], empty)
    chosen = distinct if total <= sample_rows else distinct.filter(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(1e6 * sample_rows / total))
    sample = np.array([r.vector for r in chosen.select("vector").collect()])
    forest = vectors.sparkSession.sparkContext.broadcast(Forest(sample, n_trees, depth))

    def table(columns: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(columns)

    def matrix(column: pa.Array):
        return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)

    def placed(of_query: bool):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    part = batch.slice(at, 512)
                    number, rows = part.column(0).to_numpy(), np.array(part.column(1).to_pylist())
                    if of_query:
                        found = list(forest.value.visits(rows, n_leaves))
                        each = np.repeat(np.arange(len(rows)), [len(f) for f in found])
                        tree, leaf = np.array([x for f in found for x in f]).T
                    else:
                        leaf = forest.value.leaves(rows)
                        tree, each = np.repeat(np.arange(n_trees), len(rows)), np.tile(np.arange(len(rows)), n_trees)
                        leaf = leaf.ravel()
                    raw = [r.tobytes() for r in rows]
                    yield table({"tree": pa.array(tree, pa.int32()), "leaf": pa.array(leaf, pa.int32()), "v": pa.array(number[each]),
                                 "first_id": part.column(2).take(pa.array(each)), "raw": pa.array([raw[i] for i in each], pa.binary())})
        return place

    schema = "tree int, leaf int, v long, first_id long, raw binary"
    queries = stored(given.select("vec_id", F.transform("vector", lambda x: x.cast("double")).alias("vector")).join(query_ids.select("vec_id").distinct(), "vec_id", "left_semi").distinct()
                     .join(distinct.select("v", "vector"), "vector").select("vec_id", "v"), "search-queries")
    asked = distinct.join(queries.select("v").distinct(), "v", "left_semi")
    # A leaf's vectors and queries are compared block by block, so a group's size has a bound at any scale.
    n_asked = asked.count()
    n_blocks, q_blocks = 1 + (total >> depth) // BLOCK_ROWS, 1 + n_asked // BLOCK_ROWS
    left = (distinct.select("v", "vector", F.col("first_id").cast("long")).mapInArrow(placed(False), schema).withColumn("block", F.pmod("v", F.lit(n_blocks)))
            .withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))))
    right = (asked.select("v", "vector", F.col("first_id").cast("long")).mapInArrow(placed(True), schema).withColumn("q_block", F.pmod(F.xxhash64("v"), F.lit(q_blocks)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long")))))

    def compare(rows: pa.Table, asking: pa.Table) -> pa.Table:
        out = {"q": [], "v": [], "score": []}
        if rows.num_rows and asking.num_rows:
            numbers, least, these = rows["v"].to_numpy(), rows["first_id"].to_numpy(), matrix(rows["raw"])
            asked_numbers, those = asking["v"].to_numpy(), matrix(asking["raw"])
            keep, longest = min(k + 1, len(numbers)), np.linalg.norm(these, axis=1).max()
            for a in range(0, len(those), 256):
                part = those[a:a + 256]
                rough = part @ these.T
                border = np.partition(rough, len(numbers) - keep, axis=1)[:, len(numbers) - keep]
                # Everything that may tie with the last one kept is scored row by row, so the same pair
                # gets the same score in every leaf; of equal scores the smallest ids stay.
                slack = 1e-12 * np.linalg.norm(part, axis=1) * longest
                q, v = np.nonzero(rough >= (border - slack)[:, None])
                score = np.concatenate([(these[v[i:i + PAIRS]] * part[q[i:i + PAIRS]]).sum(axis=1) for i in range(0, len(q), PAIRS)])
                order = np.lexsort((least[v], -score, q))
                q, v, score = q[order], v[order], score[order]
                kept = np.arange(len(q)) - np.searchsorted(q, q) < keep
                out["q"].append(asked_numbers[a:a + 256][q[kept]])
                out["v"].append(numbers[v[kept]])
                out["score"].append(score[kept])
        join = lambda xs, kind: pa.array(np.concatenate(xs) if xs else [], kind)
        return pa.table({"q": join(out["q"], pa.int64()), "v": join(out["v"], pa.int64()), "score": join(out["score"], pa.float64())})

    keys = ["tree", "leaf", "block", "q_block"]
    scored = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "q long, v long, score double")
    pairs = scored.groupBy("q", "v").agg(F.max("score").alias("score"))
    ids = distinct.select("v", "ids", "first_id")
    by_vector = Window.partitionBy("q").orderBy(F.desc("score"), "first_id")
    top = pairs.join(ids, "v").withColumn("nth", F.row_number().over(by_vector)).filter(F.col("nth") <= k + 1).select("q", "score", "ids")
    each = (queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q")).join(top, "q")
            .select("query_id", "score", F.explode("ids").alias("vec_id")).filter("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return each.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
