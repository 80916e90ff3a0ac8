"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campaignkit.session import checkpoint_root
from campaignkit.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, with their lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df``, already :func:`saved`, marked for broadcast when it is counted to be small.

    A larger table is returned as it is, so that Spark shuffles the join and splits its
    skewed partitions; the rows of the join are the same either way.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def texts(batch: pa.RecordBatch, column: str) -> Iterator[str]:
    """Whole texts of a batch, one at a time, null read as empty."""
    for value in batch.column(column):
        yield value.as_py() or ""


def utf8(batch: pa.RecordBatch, column: str) -> Iterator[bytes]:
    """Whole texts of a batch as UTF-8 bytes, null read as empty."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""


def with_text(df: DataFrame, document: str, text: Column) -> DataFrame:
    """Unpack the struct ``document`` with a new ``text``, and ``n_chars`` brought in line if it has one."""
    fields = df.schema[document].dataType
    changed = {"text": text}
    if "n_chars" in fields.names:
        old = F.col(document)["n_chars"]
        same = F.col(document)["text"].eqNullSafe(text)
        changed["n_chars"] = F.when(same, old).otherwise(F.length(text).cast(fields["n_chars"].dataType))
    return df.select(*[changed.get(c, F.col(document)[c]).alias(c) for c in fields.names])


Compute = Callable[[pa.RecordBatch], dict[str, list]]


def with_results(df: DataFrame, schema: str, start: Callable[[], Compute], keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``df`` and, beside them, columns computed in Python per batch.

    ``schema`` names and types the new columns as DDL. ``start`` runs once in every task and
    returns the function that computes them.
    """
    added = StructType.fromDDL(schema)
    out = StructType([df.schema[c] for c in keep] + added.fields)
    types = {f.name: f.type for f in to_arrow_schema(added)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            new = compute(batch)
            arrays = [batch.column(c) for c in keep] + [pa.array(new[n], types[n]) for n in types]
            yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return df.mapInArrow(run, out)
