"""Session settings and the shared work folder.

Jobs that write intermediate tables or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared by
all executors. Only when that setting is absent (a laptop or a test) is a fresh
local folder created and registered.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app: str = "carelake", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; registers a private local one only when none is set."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        root = tempfile.mkdtemp(prefix="carelake-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextlib.contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Let each task list many folders while tables are opened.

    By default every folder is a task of its own, and starting it takes far longer than listing the folder.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def materialize(df):
    """Cut lineage for a frame that several branches of one plan consume.

    The rows are written once to the shared checkpoint folder and read back,
    so later branches neither rescan the sources nor repeat the shuffles that
    produced them, and a lost executor does not force a recomputation from raw.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
