"""Where jobs keep durable state: the session's shared checkpoint folder.

On a cluster `spark.checkpoint.dir` names a folder every executor can
reach (HDFS, S3, ...). Jobs keep their output tables, ledgers and stream
checkpoints below it, so a lost executor or a restarted job finds them.
Only a local-mode session without that setting gets a scratch folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the SparkContext as well.

    Raises on a cluster session that names none: a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        existing = sc.getCheckpointDir()
        if existing:
            return existing
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder; jobs keep durable state there"
            )
        root = tempfile.mkdtemp(prefix="farelens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def input_tag(*parts: str) -> str:
    """Short stable tag of a job's inputs, so two inputs never share state."""
    return hashlib.sha1("\0".join(parts).encode()).hexdigest()[:12]


def state_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's durable state over the given inputs, per library
    version (a new version never resumes state laid out by an older one)."""
    from farelens import __version__

    return f"{checkpoint_root(spark).rstrip('/')}/farelens/{job}/{input_tag(__version__, *inputs)}"
