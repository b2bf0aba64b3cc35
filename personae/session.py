"""Session defaults and the shared working folder.

Jobs write intermediate tables (prediction lookups, staged load batches,
stream sinks and checkpoints) to the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor never loses state that lives
only on its local disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so that dates never shift with the
# machine's zone, and adaptive execution so that join strategies, skewed
# partitions and partition counts are decided from runtime sizes.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "personae",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for k, v in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            # Static settings (the state store provider once a stream ran)
            # cannot change on a live session; the existing value stands.
            pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own;
    on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...)")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="personae-"))
    return sc.getCheckpointDir().rstrip("/")


def _folder_key(data_dir: str) -> str:
    """A short name for a data folder; a URI is taken as it is, a local path from the root."""
    full = data_dir if "://" in data_dir or data_dir.startswith("file:") else os.path.abspath(data_dir)
    return hashlib.sha1(full.rstrip("/").encode()).hexdigest()[:12]


def workspace(spark: SparkSession, data_dir: str) -> str:
    """A folder in the shared folder that belongs to one input data folder."""
    return f"{shared_dir(spark)}/personae/{_folder_key(data_dir)}"


def database_for(data_dir: str) -> str:
    """Catalog database holding the published tables of one data folder."""
    return "people_" + _folder_key(data_dir)


def fresh_name(prefix: str) -> str:
    """A unique folder name for one run's scratch output."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
