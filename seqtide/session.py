"""Session settings and the shared work folder.

Jobs that write intermediate tables, checkpoints or outputs put them under the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage set by the cluster, and a cluster session without it is refused; a
local session without it (a test, a laptop run) gets a fresh folder once.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CKPT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "seqtide", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    parts = shuffle_partitions or cores
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(_CKPT_KEY, checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session; only when the session names none is a private
    folder created and registered, so ``DataFrame.checkpoint`` also works.
    """
    sc = spark.sparkContext
    current = None
    try:
        current = sc.getCheckpointDir()
    except Exception:
        current = None
    if not current:
        current = spark.conf.get(_CKPT_KEY, None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach; "
                "jobs keep checkpoints and intermediate tables there")
        # a local session without a configured folder: use a fresh private one
        current = tempfile.mkdtemp(prefix="seqtide-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    root = spark.conf.get("seqtide.work.root", None)
    if root:
        return root
    base = current
    if base.startswith("file:"):
        base = base[len("file:"):]
    # the checkpoint folder gets a per-context subfolder; outputs live beside it
    root = os.path.join(os.path.dirname(base.rstrip("/")) if _is_context_sub(base) else base, "seqtide")
    spark.conf.set("seqtide.work.root", root)
    return root


def _is_context_sub(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder
    tail = os.path.basename(path.rstrip("/"))
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, stable for the session (for reuse on rerun)."""
    return os.path.join(work_root(spark), *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder, for one run's output."""
    return os.path.join(work_root(spark), *parts, uuid.uuid4().hex[:12])


def dataset_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """A path under the shared folder for outputs derived from the tables in ``folder``.

    Saves that are reused on rerun (statistics, vocabulary maps, models,
    stream checkpoints) live here, keyed by the input folder, so one session
    working on two table folders never reuses the other folder's results.
    """
    import hashlib

    norm = os.path.abspath(folder.rstrip("/")) if "://" not in folder else folder.rstrip("/")
    key = f"{os.path.basename(norm)}-{hashlib.sha1(norm.encode('utf-8')).hexdigest()[:10]}"
    return work_path(spark, "by-input", key, *parts)
