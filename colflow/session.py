"""Session helpers: where jobs may put intermediate and scratch output.

Jobs never pick a machine-local folder on their own. Scratch output goes below the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
private temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and scratch output.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the session runs in local
    mode, the context's checkpoint folder is used, or a private temporary folder that becomes it; on
    a cluster an unset value is an error, since a machine-local folder would not survive executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; name a shared folder for scratch and checkpoint output"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="colflow-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """Return a new, not yet existing folder path below :func:`shared_dir`, unique to this call."""
    return f"{shared_dir(spark)}/colflow-{label}-{uuid.uuid4().hex[:12]}"
