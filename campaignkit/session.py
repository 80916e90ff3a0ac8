"""Session settings and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import hashlib
import logging
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are written for: adaptive execution re-plans joins by their runtime size,
# merges small shuffle partitions and splits skewed join partitions; the session clock is UTC
# so epoch times read the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Additional settings for a large cluster: shuffle partitions sized so each holds about the
# advisory size after adaptive merging, larger scan splits, and Arrow batches small enough
# for pages with long text.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def local_session(cores: int | str = "*", partitions: int = 8, app: str = "campaignkit") -> SparkSession:
    """A local session with the recommended settings, for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting must name shared storage, and it is required. A local session
    without it gets a fresh folder of its own for this process.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="campaignkit-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using %s for this local session", folder)
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_path(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for one job's state under the shared checkpoint folder.

    The folder is derived from the job name and its inputs, so a re-run resumes from the
    same checkpoint rather than starting over.
    """
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/campaignkit/{job}/{digest}"


def keep_repeated_keys(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a key: its last value counts.

    Without this setting such an object can't be parsed as a whole and would be left out.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
