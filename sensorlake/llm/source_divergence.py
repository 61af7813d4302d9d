"""How far the sources of a language differ in the terms they use.

Terms are counted where the documents lie, a block of texts at a time, straight from the text bytes.
Terms of up to 8 bytes become one unsigned 64-bit word and those of up to 16 bytes two; these are sorted by radix
and their runs counted.  Longer terms go to buckets of 32, 64, 128 ... bytes, each sorted bytewise.  Only counts are shuffled.

A term is a run of ASCII letters and characters from U+0080 on; only A-Z are lower-cased.  A language keeps
the terms that enough of its documents use.  Shares of a term are whole billionths, so every result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

# Text bytes counted at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 24

# The byte a term holds for each text byte, 0 for bytes between terms. Bytes from 128 on belong to characters from U+0080 on.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 0 for b in range(256)], dtype=np.uint8)
_LETTERS[65:91] += 32
# Masks that keep the first 0 to 8 bytes of a word.
_FIRST_BYTES = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], dtype=np.uint64)


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """Stable order by several unsigned keys, the most significant last, in passes over 16 bits each."""
    order = np.arange(len(keys[0]))
    for key in keys:
        for shift in range(0, 8 * key.itemsize, 16):
            digit = (key >> key.dtype.type(shift)).astype(np.uint16)
            if digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(letters: np.ndarray, start: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
    """Terms as rows of big-endian 64-bit words, filled up with zero bytes."""
    anywhere = np.ndarray((len(letters) - 7,), dtype=">u8", buffer=letters, strides=(1,))
    return np.stack([anywhere[start + at].astype(np.uint64) & _FIRST_BYTES[np.clip(length - at, 0, 8)] for at in range(0, width, 8)], axis=1)


def _long_terms(letters: np.ndarray, start: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
    """Terms as byte strings of one width, filled up with zero bytes."""
    rows = np.ndarray((len(letters) - width + 1, width), dtype=np.uint8, buffer=letters, strides=(1, 1))[start]
    rows[np.arange(width) >= length[:, None]] = 0
    return rows.view(f"S{width}")[:, 0]


def count_terms(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of the texts ``data[bounds[i]:bounds[i + 1]]``, counted per group of texts.

    ``group`` numbers the group of each text.  Yields, per bucket, arrays of term, group, occurrences and documents.
    """
    if not len(data):
        return
    letters = _LETTERS[data]
    inside = np.concatenate(([False], letters != 0, [False]))
    border = np.zeros(len(data) + 1, dtype=bool)
    border[bounds] = True
    start = np.flatnonzero(inside[1:-1] & (border[:-1] | ~inside[:-2]))
    length = np.flatnonzero(inside[1:-1] & (border[1:] | ~inside[2:])) + 1 - start
    if not len(start):
        return
    doc = np.searchsorted(bounds, start, side="right") - 1
    width = np.left_shift(8, np.ceil(np.log2(np.maximum(length, 8) / 8)).astype(np.int64))
    letters = np.concatenate((letters, np.zeros(int(width.max()), dtype=np.uint8)))
    for w in np.unique(width).tolist():
        of = np.flatnonzero(width == w)
        its_doc, its_group = doc[of], group[doc[of]].astype(np.uint32)
        if w <= 16:
            terms = _packed(letters, start[of], length[of], w)
            order = radix_order([its_group, *terms.T[::-1]])
            terms = terms[order]
            other = (terms[1:] != terms[:-1]).any(axis=1)
        else:
            terms = _long_terms(letters, start[of], length[of], w)
            order = radix_order([its_group])
            order = order[np.argsort(terms[order], kind="stable")]
            terms = terms[order]
            other = terms[1:] != terms[:-1]
        its_doc, its_group = its_doc[order], its_group[order]
        # Equal terms now follow each other by group and document.
        first = np.concatenate(([True], other | (its_group[1:] != its_group[:-1])))
        in_new_doc = np.concatenate(([True], first[1:] | (its_doc[1:] != its_doc[:-1])))
        runs = np.flatnonzero(first)
        n = np.diff(np.append(runs, len(order)))
        spelled = (terms[runs].astype(">u8") if w <= 16 else terms[runs]).view(np.uint8).reshape(len(runs), w)
        ends = np.concatenate(([0], np.cumsum((spelled != 0).sum(axis=1)))).astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), len(runs), [None, pa.py_buffer(ends), pa.py_buffer(spelled[spelled != 0])])
        yield text, its_group[runs], n, np.add.reduceat(in_new_doc.astype(np.int64), runs)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        pairs = lang.indices.to_numpy().astype(np.int64) * (len(source.dictionary) + 1) + source.indices.to_numpy()
        _, example, group = np.unique(pairs, return_index=True, return_inverse=True)
        texts = batch.column("text").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, side="right")) - 1)
            for terms, groups, n, n_docs in count_terms(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], group[at:to]):
                rows = pa.array(example[groups])
                yield pa.RecordBatch.from_arrays([batch.column("lang").take(rows), batch.column("source").take(rows), terms, pa.array(n), pa.array(n_docs)],
                                                 names=["lang", "source", "term", "n", "n_docs"])
            at = to


def _share(n: Column, total: Column, kept: Column) -> Column:
    """Share of a term in billionths, from 1 up: one is added to each kept term's count. NULL if no term is kept."""
    scaled = (n + 1).cast("decimal(19,0)") * F.lit(10 ** 9).cast("decimal(10,0)")
    return F.call_function("div", scaled, F.nullif(total + kept, F.lit(0)).cast("decimal(19,0)")) + 1


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up each source's excess over every other source of its language, for all terms of a task.

    A task holds one sum per pair of sources, which is what the report returns.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            shares = batch.column("shares").filter(pa.array(langs.indices.to_numpy() == i))
            p = shares.flatten().to_numpy().reshape(len(shares), -1)
            total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), dtype=np.int64))
            for a in range(p.shape[1]):
                apart = p[:, a:a + 1] - p
                total[a] += (apart * apart // p).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.indices(total.shape, dtype=np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a), pa.array(b), pa.array(total.reshape(-1))], names=["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every language and source of ``docs``.

    Part ``pair`` compares a source with each other source of its language: the sum over all kept terms of
    (p - q)^2 / q, p and q being the term's shares in both, each rounded down.  Part ``term`` lists the
    terms that a source uses more than its language does, with the same value, the ``top_terms`` largest ones.

    NULL text, language and source count as empty.  A source without terms is compared too; repeated
    rows are documents of their own; an empty table gives no rows.
    """
    plain = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = plain.mapInArrow(_count_batches, "lang string, source string, term string, n long, n_docs long")
    # One shuffle serves both groupings.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("found"))
    kept = stored(by_term.filter(F.col("n_docs") >= min_docs).drop("n_docs"), "kept-terms")

    found = kept.select("lang", "term", "n_lang", F.inline("found"))
    sizes = plain.select("lang", "source").distinct().join(found.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    n_terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("n_lang").alias("lang_total"))
    sizes = sizes.join(n_terms, "lang", "left").fillna(0, ["total", "kept", "lang_total"])
    place = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")
    sizes = stored(sizes.select("*", place), "source-sizes")

    langs = sizes.groupBy("lang", "kept").agg(F.sort_array(F.collect_list(F.struct("place", "source", "total"))).alias("sources"))
    count_in = F.map_from_entries("found")
    shares = F.transform("sources", lambda s: _share(F.coalesce(F.try_element_at(count_in, s["source"]), F.lit(0)), s["total"], F.col("kept")))
    sums = (kept.join(langs, "lang").select("lang", shares.alias("shares")).mapInArrow(_pair_sums, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    one, other = sizes.select("lang", "source", F.col("place").alias("a")), sizes.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = one.join(other, "lang").filter("a <> b").join(sums, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    p, q = _share(F.col("n"), F.col("total"), F.col("kept")), _share(F.col("n_lang"), F.col("lang_total"), F.col("kept"))
    used = found.join(sizes, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    terms = used.filter("p > q").select("lang", "source", "part", "item", _excess(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(terms.select("*", rank).filter(F.col("rank") <= top_terms))
