"""Language of a text from several kinds of evidence, joined by Bayes' rule.

* The text: a naive Bayes model over byte trigrams, fitted on a bounded sample of labelled texts.
* A declared language, such as a page's ``lang`` attribute, trusted to a stated degree.
* The host: how its other texts are distributed, smoothed towards the hosts under the same address suffix, and those towards all texts.

Host and suffix counts are grouped sums of text posteriors, so no host's texts meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import content_keys, stored, without

UNKNOWN = "und"
BUCKETS = 1 << 16
# Trigrams of a text overlap and repeat, so they count for less than independent evidence.
TEXT_WEIGHT = 0.25
# Texts the host prior is worth: pseudo-counts of the level above.
SMOOTHING = 5.0


def _trigrams(text: str | None):
    """Hashed byte trigrams of a lower-cased text with a space at each end."""
    import numpy as np

    raw = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    return ((raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) * np.uint32(2654435761)) >> np.uint32(16)


class TextModel:
    """Log-probabilities per trigram bucket and language, and the level under which a text is in none of them."""

    def __init__(self, languages: list[str], table, floor: float):
        self.languages, self.table, self.floor = languages, table, floor

    def posterior(self, text: str | None):
        """Probability of each language and, last, of none of them; even if the text says nothing."""
        import numpy as np

        n_classes = len(self.languages) + 1
        grams = _trigrams(text)
        if not (text or "").strip():
            return np.full(n_classes, 1 / n_classes)
        total = np.zeros(n_classes - 1)
        for i in range(0, len(grams), 1 << 16):
            total += self.table[grams[i:i + (1 << 16)]].sum(axis=0, dtype=np.float64)
        score = TEXT_WEIGHT * np.append(total, self.floor * len(grams))
        p = np.exp(score - score.max())
        return np.maximum(p / p.sum(), 1e-9)


def _joined(texts: list[str], least_bytes: int) -> list[str]:
    """The texts in their order, short ones joined until they are ``least_bytes`` long."""
    out: list[str] = []
    for t in texts:
        if out and len(out[-1].encode("utf-8", "replace")) < least_bytes:
            out[-1] += f" {t}"
        else:
            out.append(t)
    return out


def fit_text_model(labelled: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = 300, max_bytes: int = 20_000,
                   least_bytes: int = 200) -> TextModel:
    """Fit on at most ``rows_per_language`` texts of each language, chosen by hash.

    Texts of ``least_bytes`` to ``max_bytes`` come first.  A language with too few of them is also learned from the middle of longer
    texts, at most ``max_bytes`` characters each, and then from shorter texts, so every language with a labelled text is known.
    Texts without label and blank texts are not used.  With nothing to fit on, the model knows no language.
    """
    import numpy as np

    size = F.octet_length("text")
    middle = F.substring("text", F.greatest((F.length("text") / 2).cast("int") - max_bytes // 2, F.lit(1)), F.lit(max_bytes))
    usable = (
        labelled.select(F.col(language).alias("language"), F.col(text).alias("text")).filter(F.col("language").isNotNull() & (F.trim("text") != ""))
        .select("language", F.when(size > max_bytes, middle).otherwise(F.col("text")).alias("text"),
                F.when(size > max_bytes, 1).when(size < least_bytes, 2).otherwise(0).alias("choice"))
    )
    nth = F.row_number().over(Window.partitionBy("language").orderBy("choice", F.xxhash64("text"), "text"))
    sample = usable.withColumn("nth", nth).filter(F.col("nth") <= rows_per_language).select("language", "nth", "text").toPandas()
    languages = sorted(sample["language"].unique())
    if not languages:
        return TextModel([], np.zeros((BUCKETS, 0), dtype=np.float32), 0.0)
    texts = [(k, t) for k, x in enumerate(languages) for t in _joined(list(sample[sample["language"] == x].sort_values("nth")["text"]), least_bytes)]
    grams = [_trigrams(t) for _, t in texts]
    of = np.array([k for k, _ in texts])

    def fitted(rows):
        counts = np.full((BUCKETS, len(languages)), 0.2)
        for i in rows:
            counts[:, of[i]] += np.bincount(grams[i], minlength=BUCKETS)
        return np.log(counts / counts.sum(axis=0)).astype(np.float32)

    # Measured on texts the first fit has not seen. Prose scores near ``own`` in its language and near ``other`` elsewhere;
    # a text in none of the languages lies at three quarters of the way.
    half = fitted(range(0, len(grams), 2))
    means = [(half[g].mean(axis=0), k) for g, k in zip(grams[1::2], of[1::2])]
    own = np.median([m[k] for m, k in means] or [0.0])
    other = np.median([np.delete(m, k).max() for m, k in means if len(m) > 1] or [-np.log(BUCKETS)])
    return TextModel(languages, fitted(range(len(grams))), float(own - 0.75 * (own - other)))


def identify_languages(rows: DataFrame, model: TextModel, declared_trust: float = 0.9) -> DataFrame:
    """One row for each of ``rows`` (``id``, ``text``, ``declared``, ``host``, ``suffix``) with its language.

    Returns ``id``, ``text_key``, ``text_key2`` (content keys of id and text), ``language``, ``confidence``, ``text_language`` and ``declared``.
    A NULL or unheard-of declaration is no evidence; nor is a NULL host or suffix beyond what holds for all such rows.  ``language`` is ``und`` if
    no language fits the text, and for texts without letters, whatever was declared.
    """
    classes = [*model.languages, UNKNOWN]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def posterior(text: pd.Series) -> pd.Series:
        return pd.Series([shared.value.posterior(t) for t in text])

    key, key2 = content_keys("id", "text")
    read = stored(rows.select("id", key.alias("text_key"), key2.alias("text_key2"), "declared", "host", "suffix",
                              F.coalesce(F.trim("text") == "", F.lit(True)).alias("blank"), posterior("text").alias("p")), "language-texts")

    def sums(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(f"p{k}").alias(f"p{k}") for k in range(len(classes))])

    by_host = stored(sums(read.select("suffix", "host", *[F.col("p")[k].alias(f"p{k}") for k in range(len(classes))]), ["suffix", "host"]), "language-hosts")
    by_suffix, overall = sums(by_host, ["suffix"]), sums(by_host, [])
    array = lambda name: F.array(*[F.col(f"p{k}") for k in range(len(classes))]).alias(name)
    levels = stored(
        by_host.select(F.col("suffix").alias("s"), F.col("host").alias("h"), array("by_host"))
        .join(by_suffix.select(F.col("suffix").alias("s2"), array("by_suffix")), F.col("s").eqNullSafe(F.col("s2")))
        .withColumn("overall", overall.select(array("overall")).scalar())
        .select("s", "h", "by_host", "by_suffix", "overall"), "language-priors")

    def share(level: str, prior: Callable[[int], Column], k: int) -> Column:
        """A level's counts without the row itself, topped up with the level above."""
        others = F.greatest(F.col(level)[k] - F.col("p")[k], F.lit(0.0))
        size = F.greatest(sum((F.col(level)[j] for j in range(len(classes))), F.lit(0.0)) - 1, F.lit(0.0))
        return (others + SMOOTHING * prior(k)) / (size + SMOOTHING)

    everywhere = lambda k: share("overall", lambda _: F.lit(1 / len(classes)), k)
    suffix = lambda k: share("by_suffix", everywhere, k)
    fused = []
    for k, c in enumerate(classes):
        said = (F.when(~F.coalesce(F.col("declared").isin(model.languages), F.lit(False)) | F.lit(c == UNKNOWN), 1 / max(1, len(model.languages)))
                .when(F.col("declared") == c, declared_trust).otherwise((1 - declared_trust) / max(1, len(model.languages) - 1)))
        fused.append(F.col("p")[k] * said * share("by_host", suffix, k))
    joined = read.join(levels, F.col("suffix").eqNullSafe(F.col("s")) & F.col("host").eqNullSafe(F.col("h"))).withColumn("q", F.array(*fused))
    names = F.array(*[F.lit(c) for c in classes])
    best = lambda p: F.get(names, (F.array_position(p, F.array_max(p)) - 1).cast("int"))
    total = F.aggregate("q", F.lit(0.0), lambda a, x: a + x)
    return joined.select("id", "text_key", "text_key2", F.when(F.col("blank"), UNKNOWN).otherwise(best(F.col("q"))).alias("language"),
                         (F.array_max("q") / total).alias("confidence"), F.when(F.col("blank"), UNKNOWN).otherwise(best(F.col("p"))).alias("text_language"), "declared")


def page_evidence(pages: DataFrame) -> DataFrame:
    """Turn web pages (``page_id``, ``url``, ``html``) into rows for ``identify_languages``: tags, scripts and comments are taken off the text."""
    text = F.regexp_replace("html", r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})", 1))
    return pages.select(F.col("page_id").alias("id"), text.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
                        F.nullif(host, F.lit("")).alias("host"), F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"))


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents written in one of the languages that ``docs`` is labelled with, with all their columns.

    ``lang`` counts as the declared language and ``source`` as the host.  Without labelled texts to learn from, all are kept.
    """
    model = fit_text_model(docs)
    if not model.languages:
        return docs
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))
    unknown = identify_languages(rows, model).filter(F.col("language") == UNKNOWN).select("text_key", "text_key2").distinct()
    return without(docs, unknown, "doc_id", "text")
