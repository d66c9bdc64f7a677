"""Session settings and shared working folders.

Jobs that write intermediate tables, queue snapshots or stream checkpoints
put them under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster must be a shared file system.  Only a local-mode session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings every job relies on: instants are read and bucketed into days in
# UTC, and JSON objects that repeat a key are valid, the last value winning
# (at the position of the first, as in Python's ``json`` module).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Python workers get rows by size: thousands of long prompts at once would fill their memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Keyed state of any kind needs this store, which keeps it on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the package's session settings and return the session.

    Also ships the package's own functions with the tasks that run them
    (the model step, keyed state, footer reads): they are pickled by value,
    so executors need no installed copy of the package.
    """
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    if not _importable_by_workers():
        cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def _importable_by_workers() -> bool:
    """Whether Python workers can import the package themselves.

    True when it is installed (under a ``site-packages`` folder) or its
    folder is on ``PYTHONPATH`` or is the working folder, which workers
    inherit; otherwise its functions must travel with the tasks.
    """
    package_dir = os.path.dirname(os.path.abspath(sys.modules[__package__].__file__))
    root = os.path.dirname(package_dir)
    if "site-packages" in package_dir.split(os.sep):
        return True
    visible = {os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p}
    visible.add(os.path.abspath(os.getcwd()))
    return root in visible


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the folder already given to
    ``setCheckpointDir``).  A local session without one gets a new temporary
    folder, registered as its checkpoint folder; a cluster session must name
    one, since an executor-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs"
        )
    root = tempfile.mkdtemp(prefix="ledgerloom-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ledgerloom/{job}/{uuid.uuid4().hex}"
