"""Session settings and the shared work folder.

Jobs that write tables, stream checkpoints or cut lineage need a folder that every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; this module
only invents one for a local session where the setting is missing.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings a local session should have; a cluster supplies its own.
LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    # Local mode runs every task in the driver's JVM; the default 1 GB heap is too small.
    "spark.driver.memory": "8g",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app: str = "lakemill", cores: str = "*") -> SparkSession:
    """A local session with the settings the library is tested under."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder, from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is then
    registered as its checkpoint folder.  A cluster session without it is an error:
    a machine-local folder is not visible to other executors.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        try:
            if not spark.sparkContext.getCheckpointDir():
                # Named only as a setting: register it so that checkpoint() can use it.
                spark.sparkContext.setCheckpointDir(found)
        except Exception:  # Spark Connect sessions have no SparkContext
            pass
        return found.rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="lakemill-")
    spark.sparkContext.setCheckpointDir(path)
    return _configured_checkpoint_dir(spark).rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's outputs under the shared work folder."""
    return "/".join([shared_dir(spark), "lakemill", *parts])
