"""Session defaults and the shared work folder.

Jobs that cut lineage or write intermediate tables put them under the folder
the cluster names in ``spark.checkpoint.dir``.  That folder must be shared
storage on a cluster (HDFS, object store); only a local-mode session without
the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Stream state kept in RocksDB spills to local disk instead of the executor heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app: str = "tidewater", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew-join splitting, RocksDB stream state.

    ``shuffle_partitions`` should be sized so a shuffle partition holds a few
    hundred MB at the target scale; AQE coalesces small ones at run time.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use.

    Reads ``spark.checkpoint.dir``.  When it is unset and the master is local
    (tests, a laptop), a new temporary folder is made and registered; on a
    cluster an unset value is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as read back from files in the work folder, so that Spark knows its size when it plans a join."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_database(spark: SparkSession, name: str) -> str:
    """The database that keeps job ``name``'s tables; a rerun, also by another application, finds it again and replaces them.

    It lies directly in the folder that ``spark.checkpoint.dir`` names, since
    every application has a checkpoint folder of its own in there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root.rstrip('/')}/{name}'")
    return name


def new_database(spark: SparkSession, label: str) -> str:
    """Create a new catalog database stored under the work folder; returns its name."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    location = new_work_dir(spark, label)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
