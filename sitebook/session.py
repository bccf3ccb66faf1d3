"""Session helpers: a tuned local session and the shared folders jobs write to."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.sitebook.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "sitebook",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with the settings these jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:  # otherwise as the cluster sets it
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder that written tables go to.

    ``spark.sitebook.warehouse.dir`` wins; otherwise a sub-folder of the shared
    checkpoint folder that the cluster names in ``spark.checkpoint.dir``.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    return shared_folder(spark).rstrip("/") + "/sitebook-warehouse"


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share.

    A session on one machine that names none gets a new temporary folder.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sitebook-"))
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, using the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
