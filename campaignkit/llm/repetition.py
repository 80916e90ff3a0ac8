"""Periodic runs: stretches of a text in which the same words come round again and again.

Words that repeat at a distance ``lag`` lie on one diagonal of the table that compares a text
with itself. The scan goes over the words once for every scale of periods. A word whose context,
the words from it on, stood earlier in the text adds one to the match length of that lag, and a
diagonal emits its run as soon as it ends.

Only the nearest earlier occurrence of a context as long as the period has to be followed: inside
a run it lies exactly one smallest period back. This keeps the diagonals sparse, so that a text of
one word repeated a million times takes no more than a sort of its words per scale.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignkit.llm.frames import utf8, with_results

MIN_WORDS = 24
MIN_REPEATS = 3
# The shortest context followed. A run that counts holds one at its own lag from MIN_WORDS - 8 words on.
FIRST_CONTEXT = 8
RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _contexts(words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(size, at, lag)`` for contexts of 2, 4, 8 ... words that occur again, by position.

    ``lag`` tells how many words before ``at`` the same context stood last.
    """
    numbers: dict[bytes, int] = {}
    name = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    size = 1
    while len(name) > size:
        # A context of twice the size is two neighbours, and neither may be the only one of its kind.
        at = np.flatnonzero((name[:-size] >= 0) & (name[size:] >= 0))
        pair = name[at] * len(name) + name[at + size]
        order = np.argsort(pair, kind="stable")
        at, pair = at[order], pair[order]
        again = np.concatenate([[False], pair[1:] == pair[:-1]]) if len(at) else np.zeros(0, bool)
        if not again.any():
            return
        repeated = again | np.append(again[1:], False)
        name = np.full(len(name), -1)
        name[at[repeated]] = np.cumsum(~again)[repeated] - 1
        size *= 2
        later = np.flatnonzero(again)
        by_position = np.argsort(at[later])
        yield size, at[later][by_position], (at[later] - at[later - 1])[by_position]


def _diagonals(at: np.ndarray, lag: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(first, matches, lag)`` of every diagonal: neighbouring words that repeat at one lag."""
    first = matches = active = 0
    for word, distance in zip(at.tolist(), lag.tolist(), strict=True):
        if distance == active and word == first + matches:
            matches += 1
            continue
        if matches:
            yield first, matches, active
        first, matches, active = word, 1, distance
    if matches:
        yield first, matches, active


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and then by period.

    A run is a stretch that can't be extended and whose words repeat with smallest period
    ``period``, at least 24 words long and at least three periods.
    """
    found = []
    for size, at, lag in _contexts(words):
        if size < FIRST_CONTEXT:
            continue
        shortest = size // 2 + 1 if size > FIRST_CONTEXT else 1
        if MIN_REPEATS * shortest > len(words):
            break
        near = (lag >= shortest) & (lag <= size)
        for first, matches, period in _diagonals(at[near], lag[near]):
            start, length = first - period, matches - 1 + size + period
            if length >= max(MIN_WORDS, MIN_REPEATS * period):
                found.append((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without the repeats of any run: only its first period stays."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [w for w, kept in zip(words, keep.tolist(), strict=True) if kept] if runs else words


def with_runs(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``runs`` and ``collapsed``, the text without their repeats.

    Words are separated by ASCII white space, and by one space in ``collapsed``. Null texts are
    empty. ``keep`` must not hold either name.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, list]:
        runs, collapsed = [], []
        for text in utf8(batch, "text"):
            words = text.split()
            found = find_runs(words)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            collapsed.append(b" ".join(collapse(words, found)).decode())
        return {"runs": runs, "collapsed": collapsed}

    return with_results(docs, f"runs {RUN}, collapsed string", lambda: compute, keep)


def _most_repeats_first(a: Column, b: Column) -> Column:
    """Order of two runs by length / period, compared without rounding."""
    more = b["length"] * a["period"] - a["length"] * b["period"]
    order = F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
    return F.signum(order).cast("int")


def runs_report(docs: DataFrame) -> DataFrame:
    """Every document with its number of runs, the one that repeats most, and digests of all.

    Ties go to the smallest start, then the smallest period. ``runs_sha256`` covers a line
    ``start,length,period`` for every run, ``collapsed_sha256`` the text without repeats. A
    document without words has no runs; repeated rows are each answered.
    """
    most = F.try_element_at(F.array_sort("runs", _most_repeats_first), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        with_runs(docs, ["doc_id"])
        .withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            *[F.col("most")[c].alias(c) for c in ("start", "length", "period")],
            F.floor(1000 * F.col("most")["length"] / F.col("most")["period"]).alias("exponent_milli"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
