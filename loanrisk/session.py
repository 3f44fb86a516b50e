"""Session settings and the shared work folder.

Jobs that store intermediate tables (feature, label and prediction tables,
streaming checkpoints, tables kept current) write them under the folder the
cluster names in ``spark.checkpoint.dir``. A local session without that setting
gets a fresh temporary folder; a cluster session without it is an error, since
a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime join strategy,
# partition coalescing, skew splitting), UTC timestamps and ANSI SQL semantics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


# Target bytes per shuffle partition before adaptive coalescing.
SHUFFLE_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = SHUFFLE_PARTITION_BYTES) -> int:
    """Initial shuffle partition count for jobs over ``input_bytes`` of input.

    Adaptive execution coalesces small partitions at run time, so the initial
    count is sized for the largest shuffle (about the input size) and never
    below the default parallelism of a small cluster.
    """
    return max(8, math.ceil(input_bytes / partition_bytes))


def configure_for_input(spark: SparkSession, input_bytes: int) -> None:
    """Apply the recommended settings and size shuffles for ``input_bytes``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    partitions = shuffle_partitions_for(input_bytes)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(SHUFFLE_PARTITION_BYTES))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(SHUFFLE_PARTITION_BYTES))


def build_local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "loanrisk"
) -> SparkSession:
    """A local session with the recommended settings, for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``; only a local session without it gets a new
    temporary folder, which is then set as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None
        )
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a shared folder"
                )
            root = tempfile.mkdtemp(prefix="loanrisk-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/loanrisk/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
