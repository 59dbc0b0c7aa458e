"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts at run time, and skewed join partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, app: str = "marketlens", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only on local masters.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``;
    a machine-local temporary folder would vanish with the executor that wrote it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="marketlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for tables the jobs write: next to the checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ckpt = ensure_checkpoint_dir(spark)
    # getCheckpointDir adds a per-application sub-folder; keep tables beside it.
    return os.path.dirname(ckpt.rstrip("/"))


def work_folder(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared root; ``fresh`` adds a unique suffix for one run."""
    base = "/".join([shared_root(spark), "marketlens", *parts])
    return f"{base}-{uuid.uuid4().hex[:12]}" if fresh else base


def source_folder(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """The same folder under the shared root for every run over one source."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return work_folder(spark, f"{purpose}-{tag}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared root and read back.

    Cuts lineage like a checkpoint, but evaluates the plan once, keeps column
    statistics for the next plan, and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_folder(spark, name, fresh=True)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
