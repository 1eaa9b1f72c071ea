"""Session settings and the shared work folders that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here is planned for: adaptive execution re-plans joins and
# splits skewed partitions at runtime, and all calendar work is done in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keeps the state of streams on disk instead of in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

STORE_CONF_KEY = "reelcast.store.dir"


def build_session(app_name: str = "reelcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    In order: ``spark.checkpoint.dir`` (or the context's checkpoint
    directory), then ``spark.sql.streaming.checkpointLocation``. A local
    session may do without and uses a subfolder of the SQL warehouse; on a
    cluster, whose machines may not share that, one has to be set.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.streaming.checkpointLocation", None))
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/reelcast-work"
    return root.rstrip("/")


def store_root(spark: SparkSession) -> str:
    """Folder holding the stored tables; defaults to a subfolder of the checkpoint root."""
    root = spark.conf.get(STORE_CONF_KEY, None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/reelcast-store"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job (sink plus checkpoint)."""
    return f"{checkpoint_root(spark)}/reelcast-runs/{job}/{uuid.uuid4().hex}"


def stored_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and continue from there.

    Compressed columns take a fraction of a checkpoint's space where rows share values.
    """
    location = new_run_folder(df.sparkSession, "lineage")
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in shared storage and continue from there.

    A reliable checkpoint when the context has a checkpoint directory,
    otherwise :func:`stored_rows`. Later actions read the stored rows instead of
    recomputing the lineage, and a lost executor recomputes from them.
    """
    return df.checkpoint(eager=True) if df.sparkSession.sparkContext.getCheckpointDir() else stored_rows(df)
