"""Session helpers: a tuned local session for tests and tools, and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.postlens.outputDir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "postlens") -> SparkSession:
    """A local session configured like the jobs expect: UTC, AQE on, no UI.

    A checkpoint folder is created only when the session has none configured.
    """
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("POSTLENS_DRIVER_MEMORY", "16g"))
        .config("spark.sql.autoBroadcastJoinThreshold", str(32 * 1024 * 1024))
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring one for local sessions that lack it.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``; a
    machine-local folder is only chosen when the master itself is local.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage before running iterative jobs"
            )
        conf_dir = tempfile.mkdtemp(prefix="postlens-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, conf_dir)
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs store their tables: ``spark.postlens.outputDir`` or the checkpoint folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = ensure_checkpoint_dir(spark)
    return ckpt.rstrip("/") + "/postlens-tables"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job named ``name``."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


_SHIPPED_CONF = "spark.postlens.packageShipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per session.

    Jobs that run Python on executors (``mapInPandas``) call this; clusters where the package is
    installed on every node lose nothing but a small upload.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="postlens-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "postlens"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
