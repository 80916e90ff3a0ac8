"""Lasting tables kept as numbered Parquet snapshots.

A table folder holds ``version=<n>`` sub-folders. A new state is written to the next number,
and a version counts once Spark's committer has written its ``_SUCCESS`` marker, so readers
never see a half-written state and a failed job leaves the previous one current. Old
versions are kept; removing them is left to the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, table_path: str, committed: bool) -> list[int]:
    fs, root, jvm = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and name[8:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not committed or fs.exists(marker):
                found.append(int(name[8:]))
    return sorted(found)


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Snapshot numbers whose write finished."""
    return _versions(spark, table_path, committed=True)


def version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/version={version:08d}"


def read_current(spark: SparkSession, table_path: str, up_to: int | None = None) -> DataFrame | None:
    """The newest committed snapshot, or the newest ``up_to`` a version; None when there is none yet."""
    versions = [v for v in committed_versions(spark, table_path) if up_to is None or v <= up_to]
    if not versions:
        return None
    return spark.read.parquet(version_path(table_path, versions[-1]))


def next_version(spark: SparkSession, table_path: str) -> int:
    """The number after the last one; numbers of unfinished writes are skipped too, never reused."""
    versions = _versions(spark, table_path, committed=False)
    return (versions[-1] + 1) if versions else 1


def write_next(spark: SparkSession, table_path: str, df: DataFrame) -> int:
    """Write ``df`` as the next snapshot and return its number."""
    nxt = next_version(spark, table_path)
    df.write.mode("error").parquet(version_path(table_path, nxt))
    return nxt


def write_version(spark: SparkSession, table_path: str, df: DataFrame, version: int) -> None:
    """Write ``df`` as snapshot ``version``, replacing an unfinished or repeated write of it.

    Streaming jobs pass ``batch id + 1``: a micro-batch that is run again after a failure
    rewrites the same snapshot instead of adding another.
    """
    df.write.mode("overwrite").parquet(version_path(table_path, version))


def upsert(
    spark: SparkSession,
    table_path: str,
    updates: DataFrame,
    key: list[str],
    order: list[str],
    version: int | None = None,
) -> None:
    """Merge ``updates`` into the table: per ``key`` the row greatest in ``order`` wins.

    One aggregate over old and new rows, with a map-side partial step per key; the merged
    state is written as the next snapshot (or as ``version`` when given).
    """
    from pyspark.sql import functions as F

    current = read_current(spark, table_path)
    cols = updates.columns
    merged = updates if current is None else current.select(*cols).unionByName(updates)
    rest = [c for c in cols if c not in key and c not in order]
    best = merged.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    result = best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*cols)
    if version is None:
        write_next(spark, table_path, result)
    else:
        write_version(spark, table_path, result, version)
