"""Spark session and shared storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI SQL (bad casts must be explicit
# ``try_*``), adaptive execution with skew-join splitting, and the session
# time zone in UTC because every timestamp is a UTC wall-clock value.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Of a name repeated in a JSON object the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "homerank",
                  memory: str = "8g") -> SparkSession:
    """A local session for development and tests."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.driver.memory", memory))
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs rely on to a running session."""
    for k, v in JOB_CONF.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)
    return spark


# One folder per running application, found once.
_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """This application's folder under the one that ``spark.checkpoint.dir`` names.

    On a cluster this setting must name storage every executor can reach.  Where
    it is unset and Spark runs in local mode (tests and development), a fresh
    local folder takes its place.
    """
    app = spark.sparkContext.applicationId
    if app not in _ROOTS:
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
            root = tempfile.mkdtemp(prefix="homerank-")
        _ROOTS[app] = f"{root.rstrip('/')}/homerank-{app}-{uuid.uuid4().hex[:8]}"
    return _ROOTS[app]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df, name: str = "stage"):
    """Write ``df`` once as a Parquet table in a new folder under the shared
    checkpoint folder and return it read back: later jobs read the table
    instead of recomputing ``df``, and its lineage ends there."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
