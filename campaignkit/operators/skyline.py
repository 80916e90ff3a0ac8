"""Rows that no other row beats in several respects at once (a skyline).

Tasks first drop the rows beaten within their own partition, which leaves few. The rest is compared
with itself, one bounded block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignkit.session import checkpoint_root

BLOCK_ROWS = 50_000
# Comparisons that a task holds at once.
_CHUNK = 4_000_000


def _beaten(points: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """Which ``points`` one of the ``others`` beats; every array holds one respect, smaller being better."""
    out = np.zeros(len(points[0]), bool)
    step = max(1, _CHUNK // max(1, len(others[0])))
    for at in range(0, len(out), step):
        near = differs = None
        for p, o in zip(points, others, strict=True):
            part = p[at : at + step, None]
            near = o <= part if near is None else near & (o <= part)
            differs = o < part if differs is None else differs | (o < part)
        out[at : at + step] = (near & differs).any(axis=1)
    return out


def _arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy(zero_copy_only=False) for column in batch.columns]


def _batch(points: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(p) for p in points], names=names)


def unbeaten(df: DataFrame, lower: list[str], higher: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of ``df`` that no other row beats.

    A row beats another when it is at least as low in all columns ``lower``, at least as high in
    all columns ``higher``, and differs in one of them. Rows equal in all of them stay or go
    together. Rows with a null in one of these numeric columns are left out and beat nobody.
    """
    respects = [*lower, *higher]
    rated = df.dropna(subset=respects)
    # Turned round, so that smaller is better everywhere.
    points = rated.select(*[F.col(c) for c in lower], *[(-F.col(c)).alias(c) for c in higher])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            new = _arrays(batch)
            if best is not None:
                new = [n[~lost] for lost in [_beaten(new, best)] for n in new]
            new = [n[~lost] for lost in [_beaten(new, new)] for n in new]
            kept = [] if best is None else [b[~lost] for lost in [_beaten(best, new)] for b in best]
            best = [np.concatenate(pair) for pair in zip(kept, new, strict=True)] if kept else new
        if best is not None:
            yield _batch(best, respects)

    checkpoint_root(df.sparkSession)
    left = points.mapInArrow(own, points.schema).distinct().checkpoint(eager=True)
    blocks = -(-left.count() // block_rows)
    rest = left
    for n in range(blocks):
        block = left.where(F.pmod(F.xxhash64(*respects), F.lit(blocks)) == n).toArrow().combine_chunks()
        others = [column.to_numpy() for column in block.columns]

        def against(batches: Iterator[pa.RecordBatch], others: list[np.ndarray] = others) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(~_beaten(_arrays(batch), others)))

        rest = rest.mapInArrow(against, points.schema)
    found = rest.select(*lower, *[(-F.col(c)).alias(c) for c in higher])
    return rated.join(found, respects, "left_semi")
