"""Reading the landed campaign tables.

Each table is a Parquet dataset named ``<root>/<name>.parquet``. Readers return lazy
DataFrames; callers select what they need so Spark prunes columns at the scan and pushes
their filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "submissions",
    "accounts",
    "roster",
    "roster_changes",
    "cost_sheet",
    "posts",
    "responses",
    "snapshots",
    "link_lines",
    "sheet_files",
    "campaigns",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one landed table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A streaming scan of one landed table: new files are picked up as they land.

    A table stored as a folder of Parquet files is watched as that folder; a single-file
    table is watched through its parent folder with a file-name filter.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
