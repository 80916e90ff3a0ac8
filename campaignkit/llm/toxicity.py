"""Toxic passages as maximum-scoring segments of token log-odds.

A lexicon is learned from labelled documents: every word, and every word start, gets the
log-odds of being used in a toxic against a clean document, smoothed by a Dirichlet prior
(Monroe et al., "Fightin' Words", 2008). Words whose log-odds are significant keep them; all
others cost a little. Ruzzo and Tompa's linear-time scan then finds every maximal segment of a
text, and Karlin-Altschul extreme-value statistics say how likely a clean text of that length
would hold one as heavy. The product over a document's significant passages gives its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignkit.llm.frames import read, saved, texts, with_results

WORDS = re.compile(r"[^\W\d_]+")
# Letters of a word start: inflected forms that were never labelled are read by it.
START = 4
# A word counts as toxic when its log-odds lie this many standard errors above zero, and are
# at least so large: ordinary words that are somewhat commoner in toxic texts say little.
SIGNIFICANCE = 2.5
LEAST_ODDS = 2.5
# Share of toxic words expected inside a toxic passage; sets the cost of every other word.
DENSITY = 0.05
# One in so many clean documents sets the extreme-value parameters instead of word scores.
CALIBRATION = 5
# Passages that a clean text would hold less often than this are reported.
MAX_EXPECTED = 0.05
REJECT_FROM = 0.7


@dataclass(frozen=True)
class Lexicon:
    """Learned scores: ``words`` and ``starts`` by text, ``other`` for any further word."""

    words: dict[str, float]
    starts: dict[str, float]
    other: float
    decay: float
    prior: float


class _Scores(dict):
    """Score by word, filled as words are met, and emptied before it outgrows its memory."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) >= 500_000:
            self.clear()
        known = self.lexicon.words.get(word)
        score = known if known is not None else self.lexicon.starts.get(word[:START], self.lexicon.other)
        self[word] = score
        return score


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either class that use each word (``w``) and each word start (``s``)."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())

    def flush() -> pa.RecordBatch:
        features = list(counts[0].keys() | counts[1].keys())
        out = pa.RecordBatch.from_arrays(
            [
                pa.array([f[0] for f in features], pa.string()),
                pa.array([f[1:] for f in features], pa.string()),
                pa.array([counts[0][f] for f in features], pa.int64()),
                pa.array([counts[1][f] for f in features], pa.int64()),
            ],
            names=["kind", "feature", "clean", "toxic"],
        )
        counts[0].clear()
        counts[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(texts(batch, "text"), batch.column("toxic").to_pylist(), strict=True):
            found = WORDS.findall(text.lower())
            used = set(found)
            own = counts[1 if toxic else 0]
            own.update(["w" + w for w in used])
            own.update({"s" + w[:START] for w in used})
            own.update({"n": 1, "t": len(found)})
            if len(counts[0]) + len(counts[1]) > 400_000:
                yield flush()
    yield flush()


def _clean_scores(rows: DataFrame, lexicon: Lexicon) -> tuple[Counter, float]:
    """How many words of clean texts have each positive score, to a tenth, and of how many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, counts = _Scores(lexicon), Counter()
        for batch in batches:
            for text in texts(batch, "text"):
                counts.update(round(scores[w], 1) for w in WORDS.findall(text.lower()))
        yield pa.RecordBatch.from_pydict({"score": list(counts.keys()), "words": list(counts.values())})

    found = rows.select("text").mapInArrow(run, "score double, words long").groupBy("score").agg(F.sum("words")).collect()
    counts = Counter({r[0]: r[1] for r in found if r[0] > 0})
    # The heaviest word may be met once more in as many words.
    counts[max(lexicon.words.values(), default=1.0)] += 1
    return counts, float(sum(r[1] for r in found) + 1)


def _decay(scores: Counter, total: float, other: float) -> float:
    """The positive root of ``sum(p * exp(decay * score)) = 1`` over the words of clean texts."""

    def excess(x: float) -> float:
        rare = sum(n / total * math.expm1(x * s) for s, n in scores.items())
        return rare + (1 - sum(scores.values()) / total) * math.expm1(x * other)

    low, high = 0.0, 1.0
    while excess(high) < 0 and high < 64:
        low, high = high, high * 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if excess(mid) < 0 else (low, mid)
    return max(low, 1e-3)


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_documents: int = 200_000) -> Lexicon:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    At most about ``max_documents`` labelled documents are used, chosen by a hash of the
    doc_id when there are more, which bounds the lexicon; rows without a label are skipped.
    Without a toxic or a clean example the lexicon is empty and every text scores the prior.
    """
    known = saved(labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    share = max_documents / max(known.count(), max_documents)
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    calibrates = (F.col("toxic") == 0) & (F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(CALIBRATION)) == 0)
    counted = saved(
        rows.where(~calibrates)
        .mapInArrow(_feature_counts, "kind string, feature string, clean long, toxic long")
        .groupBy("kind", "feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    size = {r.kind: r for r in counted.where("kind in ('n', 't')").collect()}
    n1, n0 = (size["n"].toxic, size["n"].clean) if "n" in size else (0, 0)
    empty = Lexicon({}, {}, math.log1p(-DENSITY), 1.0, (n1 + 1) / (n1 + n0 + 2))
    if not n1 or not n0:
        return empty
    # A symmetric Dirichlet prior of half a document for each word and class.
    y1, y0 = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(y1 / (n1 + 1 - y1)) - F.log(y0 / (n0 + 1 - y0))
    heavy = (
        counted.where("kind in ('w', 's') and toxic >= 3")
        .withColumn("score", odds)
        .where((F.col("score") >= LEAST_ODDS) & (F.col("score") > SIGNIFICANCE * F.sqrt(1 / y1 + 1 / y0)))
        .collect()
    )
    lexicon = replace(
        empty,
        words={r.feature: r.score for r in heavy if r.kind == "w"},
        starts={r.feature: r.score for r in heavy if r.kind == "s"},
        prior=n1 / (n1 + n0 * CALIBRATION / (CALIBRATION - 1)),
    )
    return replace(lexicon, decay=_decay(*_clean_scores(rows.where(calibrates), lexicon), lexicon.other))


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """Every maximal-scoring segment as ``(start, end, score)``, end exclusive, in linear time.

    The segments are disjoint, and none can be extended or cut for a higher score.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sums before and after, link
    total = 0.0
    for i, s in enumerate(scores):
        before = total
        total += s
        if s <= 0:
            continue
        start, end = i, i + 1
        while True:
            # The nearest earlier segment that begins on a lower sum; links skip the others.
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((start, end, before, total, j))
                break
            start, before = found[j][0], found[j][2]
            del found[j:]
    return [(start, end, after - before) for start, end, before, after, _ in found]


def toxic_passages(text: str, scores: _Scores) -> tuple[float, list[tuple[int, int, float]]]:
    """Score of a text from 0 to 1, and its significant passages as word ranges with scores."""
    lexicon = scores.lexicon
    values = list(map(scores.__getitem__, WORDS.findall(text.lower())))
    log_chance, passages = 0.0, []
    if values and max(values) > 0:
        for start, end, score in maximal_segments(values):
            # Expected number of segments as heavy in a clean text of this length.
            expected = math.log(len(values)) - lexicon.decay * score
            if expected < 0:
                passages.append((start, end, score, expected))
        log_chance = sum(p[3] for p in passages) - math.lgamma(len(passages) + 1)
    chance = math.exp(min(0.0, log_chance))
    score = lexicon.prior / (lexicon.prior + (1 - lexicon.prior) * chance)
    return score, [p[:3] for p in passages if p[3] < math.log(MAX_EXPECTED)]


def score_documents(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``score`` and ``passages`` (word ranges, end exclusive) of every text.

    One row per row of ``docs``; null and empty texts score a little below the prior share of
    toxic documents or at it. Only ``text`` is read for the score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def start():
        scores = _Scores(shared.value)

        def compute(batch: pa.RecordBatch) -> dict[str, list]:
            out = [toxic_passages(t, scores) for t in texts(batch, "text")]
            return {
                "score": [o[0] for o in out],
                "passages": [[dict(zip(("start", "end", "score"), p, strict=True)) for p in o[1]] for o in out],
            }

        return compute

    schema = "score double, passages array<struct<start: int, end: int, score: double>>"
    return with_results(docs, schema, start, keep)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose score reaches the rejection threshold.

    All columns, rows with a null doc_id and repeated rows pass through unchanged; texts never
    leave their partition.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_lexicon(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(shared.value)
        for batch in batches:
            clean = [toxic_passages(t, scores)[0] < REJECT_FROM for t in texts(batch, "text")]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out() -> F.Column:
    """A third of the documents, by checksum of the id, whose labels are never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, held_out, score, predicted, passages`` for every document.

    Documents marked ``held_out`` keep their labels out of training, so that accuracy can be
    measured on them.
    """
    docs = read(spark, root, "documents")
    lexicon = learn_lexicon(docs, read(spark, root, "labels").where(~held_out()))
    scored = score_documents(docs.select("doc_id", "text"), lexicon, ["doc_id"])
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"),
        "passages",
    )
