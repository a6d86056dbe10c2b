"""Session helpers: recommended settings and the shared scratch folder.

Jobs never pick a machine-local folder on a cluster. Anything a job must write (model
directories, sink folders, streaming checkpoints, lineage cuts) goes under the folder named by
``spark.checkpoint.dir``. Only a local-mode session without that setting gets a fresh temporary
folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the plans in this library: adaptive execution re-plans joins and
# coalesces shuffle partitions from runtime sizes, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "reelcast",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir). When neither is set
    and the session runs in local mode, a fresh temporary folder is created and registered;
    on a cluster an unset folder is an error, because a machine-local path would not survive
    the loss of the machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reelcast jobs")
    root = tempfile.mkdtemp(prefix="reelcast-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job output."""
    root = checkpoint_root(spark)
    return os.path.join(root, purpose, uuid.uuid4().hex) if "://" not in root else \
        f"{root}/{purpose}/{uuid.uuid4().hex}"


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A deterministic path under the checkpoint root (for outputs that later jobs reload)."""
    root = checkpoint_root(spark)
    return "/".join([root, *parts])


def run_path(spark: SparkSession, purpose: str, *inputs) -> str:
    """The folder of a job for these inputs, the same in every session, so that a later call can go on."""
    return stable_path(spark, purpose, hashlib.sha1("|".join(map(str, inputs)).encode()).hexdigest()[:16])
