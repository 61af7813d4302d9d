"""Quality rules with cut-offs learned per language and source.

Each text gets a few measures.  Their distribution in every (language, source)
group is held in a mergeable KLL quantile sketch; groups too small to judge by
themselves use the merged sketch of their language, then of all documents.  A document is
rejected if a measure lies far outside its group's middle half.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import content_keys, stored, without

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """Words lying in windows whose hash occurs twice or more: sort (hash, place), keep equal neighbours, add up."""
    def places(s: Column) -> Column:
        def shared(x: Column, i: Column) -> Column:
            before = (i > 0) & F.get(s, i - 1)["h"].eqNullSafe(x["h"])
            return before | F.get(s, i + 1)["h"].eqNullSafe(x["h"])
        return F.array_sort(F.transform(F.filter(s, shared), lambda x: x["i"]))

    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(acc: Column, i: Column) -> Column:
        end = (i + WINDOW).cast("long")
        return F.struct(end.alias("end"), (acc["n"] + end - F.greatest(acc["end"], i.cast("long"))).alias("n"))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(_let(pairs, places), start, add, lambda acc: acc["n"])


def repeated_words(words: Column) -> Column:
    """Words covered by 8-word windows that occur at least twice in the same text."""
    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(_covered(w))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, _let(_let(hashed, windows), count)).otherwise(F.lit(0).cast("long"))


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, content keys of these and the text, and the counts of every text; a NULL text counts as empty."""
    key, key2 = content_keys("doc_id", "lang", "source", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.select("doc_id", "lang", "source", key.alias("row_key"), key2.alias("row_key2"), text.alias("text"), words.alias("words"), lines.alias("lines"))
        .select(
            "doc_id", "lang", "source", "row_key", "row_key2",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"))
    )


def _rates() -> dict[str, Column]:
    """What is compared within a group, with counts turned into rates so that length alone decides nothing."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / n,
        "symbol_rate": F.col("n_symbols") / n,
        "repeat_rate": F.col("n_repeat_words") / n,
    }


# How far beyond the quartiles a rate may lie: times the quartile distance, plus a fixed margin for groups that hardly vary.
FENCE = 4.0
MARGIN = {"word_length": 1.0, "symbol_rate": 0.2, "repeat_rate": 0.2}


def _sketch(df: DataFrame, keys: list[str], parts: bool) -> DataFrame:
    """Sketches of every rate per group; ``parts``: ``df`` holds finer sketches to merge instead of rows."""
    one = F.kll_merge_agg_double if parts else F.kll_sketch_agg_double
    rows = F.sum("n") if parts else F.count(F.lit(1))
    return df.groupBy(*keys).agg(rows.alias("n"), *[one(F.col(r)).alias(r) for r in _rates()])


def thresholds(scored: DataFrame, least_rows: int = 200) -> DataFrame:
    """One row per (lang, source) with the lowest and highest allowed value of each rate.

    Rows are summarised once; language-wide and overall sketches are merged from those summaries.
    """
    rated = scored.filter("n_words > 0").select("lang", "source", *[c.alias(r) for r, c in _rates().items()])
    fine = stored(_sketch(rated, ["lang", "source"], parts=False), "quality-sketches")
    by_lang = _sketch(fine, ["lang"], parts=True).select(F.col("lang").alias("l"), F.struct("n", *_rates()).alias("by_lang"))
    overall = _sketch(fine, [], parts=True)
    levels = (
        fine.join(by_lang, F.col("lang").eqNullSafe(F.col("l")))
        .withColumn("overall", overall.select(F.struct("n", *_rates())).scalar())
    )
    limits = []
    for r in _rates():
        sketch = (F.when(F.col("n") >= least_rows, F.col(r)).when(F.col("by_lang.n") >= least_rows, F.col(f"by_lang.{r}"))
                  .otherwise(F.col(f"overall.{r}")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        slack = FENCE * (high - low) + MARGIN[r]
        limits += [(low - slack).alias(f"{r}_low"), (high + slack).alias(f"{r}_high")]
    return levels.select("lang", "source", *limits)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    Fixed rules come first: fewer than 20 words, or over 30 % of words in repeated
    windows, fail (so do NULL and empty texts).  The rest are kept if every rate lies within
    the limits of their language and source; NULL is a language and a source of its own.
    Repeated rows each get their own row.  No documents give no rows.
    """
    scored = stored(measures(docs), "quality-measures")
    limits = stored(thresholds(scored), "quality-limits").select(F.col("lang").alias("l"), F.col("source").alias("s"), F.struct("*").alias("limit"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    inside = F.lit(True)
    for r, value in _rates().items():
        inside = inside & value.between(F.col(f"limit.{r}_low"), F.col(f"limit.{r}_high"))
    return (
        scored.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
        .select(*scored.columns, failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(True))).alias("kept"))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    judged = apply_quality_rules(docs).filter("NOT kept").select("row_key", "row_key2").distinct()
    return without(docs, judged, "doc_id", "lang", "source", "text")
