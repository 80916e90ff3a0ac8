"""Quality of documents from their own text and from the sites they come from.

A small logistic model reads a document's form, such as repetition, symbols, capitals and word
lengths, and its words: how much more often each is used in good documents than in bad ones.
Sites are judged by the evidence of all their documents, in two levels such as host and path.
Empirical Bayes sets how much to trust a site: one with few documents is drawn towards the
level above it, and that one towards the whole corpus, the more so the less sites differ.
A document's own evidence is taken out of its site's before the two are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.frames import read, saved, small_side, utf8, with_results

_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
KEEP_FROM = 0.5
# Words share this many places by their hash; each place has one weight.
WORD_PLACES = 2**18


def form_of(text: bytes) -> list[float]:
    """Numbers that describe the form of a UTF-8 text; all zero without words."""
    words = text.split()
    if not words:
        return [0.0] * 7
    n, size = len(words), len(text)
    symbols = size - len(text.translate(None, _SYMBOLS))
    capitals = size - len(text.translate(None, _CAPITALS))
    repeated = sum(map(bytes.__eq__, words[1:], words))
    distinct = len(set(words))
    # Texts of natural language gain new words roughly as a power of their length.
    variety = np.log(distinct) / np.log(n) if n > 1 else 1.0
    return [1.0, symbols / size, capitals / size, repeated / n, float(variety), float(np.log(sum(map(len, words)) / n)), 1 / n]


def word_places(text: bytes) -> list[int]:
    """Places of the distinct words of a UTF-8 text, capitals A-Z as small letters."""
    return list({zlib.crc32(word) % WORD_PLACES for word in set(text.lower().split())})


def _place_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, WORD_PLACES + 1), np.int64)  # the last place counts documents
    for batch in batches:
        for text, quality in zip(utf8(batch, "text"), batch.column("quality").to_pylist(), strict=True):
            counts[quality, [*word_places(text), WORD_PLACES]] += 1
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, counts[0, used], counts[1, used])], names=["place", "bad", "good"])


def learn_words(labelled: DataFrame) -> np.ndarray:
    """The weight of every word place: log odds of good documents against bad ones.

    ``labelled`` has columns ``text, quality``. Counts are smoothed by one document of each kind, so
    rare words weigh little.
    """
    bad, good = np.zeros(WORD_PLACES + 1), np.zeros(WORD_PLACES + 1)
    counts = labelled.select("text", "quality").mapInArrow(_place_counts, "place long, bad long, good long")
    for r in counts.groupBy("place").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect():
        bad[r.place], good[r.place] = r.bad, r.good
    if not bad[-1] or not good[-1]:
        return np.zeros(WORD_PLACES, np.float32)
    weights = np.log((good + 1) / (good[-1] + 2)) - np.log((bad + 1) / (bad[-1] + 2))
    return weights[:-1].astype(np.float32)


def with_form(docs: DataFrame, keep: list[str], word_weights: np.ndarray) -> DataFrame:
    """Columns ``keep`` with ``form``: the numbers of :func:`form_of` and the mean weight of the words."""
    shared = docs.sparkSession.sparkContext.broadcast(word_weights)

    def form(text: bytes) -> list[float]:
        places = word_places(text)
        return [*form_of(text), float(shared.value[places].mean()) if places else 0.0]

    return with_results(docs, "form array<double>", lambda: lambda batch: {"form": [form(t) for t in utf8(batch, "text")]}, keep)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights, the constant first, of a logistic regression on standardised columns of ``x``."""
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread == 0] = 1
    z = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    penalty = np.diag([1e-6, *[ridge] * x.shape[1]])
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z.T * (p * (1 - p))) @ z + penalty, z.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    slopes = w[1:] / spread
    return np.concatenate(([w[0] - slopes @ mean], slopes))


def known_quality(labels: DataFrame, max_documents: int = 100_000) -> DataFrame:
    """``doc_id, quality, for_words`` of documents to learn from, at most about ``max_documents``.

    When there are more, a hash of the doc_id chooses. Half of them, ``for_words``, teach the weights of words and
    the others those of the model, which so sees words as they do on new documents. Of several
    labels for one document the highest counts.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    known = saved(known)
    share = max_documents / max(known.count(), max_documents)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(1_000_000))
    return known.where(draw < int(share * 1_000_000)).withColumn("for_words", F.pmod(F.xxhash64("doc_id", F.lit(31)), F.lit(2)) == 0)


def learn_form(labelled: DataFrame) -> list[float]:
    """Weights of the numbers in ``form``, the constant first, fitted on ``quality`` (0 or 1).

    With one class only, they say nothing and every document has the same evidence.
    """
    rows = labelled.select("form", "quality").toPandas()
    if rows["quality"].nunique() < 2:
        return [0.0]
    return fit_logistic(np.array(rows["form"].tolist()), rows["quality"].to_numpy(float)).tolist()


def _logit(p: Column) -> Column:
    inside = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def _strength(groups: DataFrame, mean: str, total: str) -> float:
    """Documents' worth of trust in the level above, from how much ``groups`` differ (moments)."""
    n, gap = F.col("n"), F.col(total) / F.col("n") - F.col(mean)
    row = groups.agg(
        F.sum(n * gap * gap), F.count("*"), F.sum(n), F.sum(n * n), F.sum(n * F.col(mean) * (1 - F.col(mean))), F.sum("within")
    ).first()
    if not row[1] or row[1] < 2:
        return 1e6
    squares, count, docs, docs2, spread, within = (float(v) for v in row)
    noise = within / docs
    between = (squares - (count - 1) * noise) / max(docs - docs2 / docs, 1e-9)
    return min(max(spread / docs / between - 1, 1.0), 1e6) if between > 0 else 1e6


def score_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column) -> DataFrame:
    """``doc_id, evidence, site_quality, score, keep`` for every row of ``docs``.

    ``evidence`` is what the text alone says, ``site_quality`` the posterior of the document's
    section without the document itself, and ``score`` their combination, all from 0 to 1.
    Null sites and sections are groups of their own.
    """
    placed = docs.select("doc_id", "text", *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in (("site", site), ("section", section))])
    known = F.broadcast(known_quality(labels))
    word_weights = learn_words(placed.join(known.where("for_words"), "doc_id"))
    forms = saved(with_form(placed, ["doc_id", "site", "section"], word_weights))
    weights = learn_form(forms.join(known.where("not for_words"), "doc_id"))
    linear = F.lit(weights[0]) + sum(F.col("form")[i] * w for i, w in enumerate(weights[1:]))
    scored = forms.select("doc_id", "site", "section", (1 / (1 + F.exp(-linear))).alias("p"))

    sections = saved(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("sum_p"), F.sum(F.col("p") * F.col("p")).alias("sum_p2")))
    within = F.col("sum_p2") - F.col("sum_p") * F.col("sum_p") / F.col("n")
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "sum_p", "sum_p2")])
    overall = sites.agg(F.sum("sum_p") / F.sum("n")).first()[0] or 0.5
    top = _strength(sites.withColumn("mean", F.lit(overall)).withColumn("within", within), "mean", "sum_p")
    both = sections.withColumn("within", within).join(
        sites.select("site", F.col("n").alias("site_n"), F.col("sum_p").alias("site_p")), "site"
    )
    low = _strength(both.withColumn("mean", F.col("site_p") / F.col("site_n")), "mean", "sum_p")

    site_quality = (F.col("site_p") - F.col("p") + top * overall) / (F.col("site_n") - 1 + top)
    quality = (F.col("sum_p") - F.col("p") + low * site_quality) / (F.col("n") - 1 + low)
    groups = small_side(saved(both.select("site", "section", "n", "sum_p", "site_n", "site_p")))
    joined = scored.join(groups, ["site", "section"]).withColumn("site_quality", quality)
    score = 1 / (1 + F.exp(-(_logit(F.col("p")) + _logit(F.col("site_quality")) - _logit(F.lit(overall)))))
    return joined.select("doc_id", F.col("p").alias("evidence"), "site_quality", score.alias("score"), (score >= KEEP_FROM).alias("keep"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; its source is the site, and the source's language the section."""
    docs = read(spark, root, "documents")
    return score_quality(docs, read(spark, root, "labels"), F.col("source"), F.col("lang"))
