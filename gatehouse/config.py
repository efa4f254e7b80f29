"""Session settings and the shared work folder.

Jobs that write tables (ingestion, state snapshots, streaming state) put them
under the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by all executors and survives executor loss.  Only a local session
without that setting gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every gatehouse job expects.  Time arithmetic never depends on the
# session time zone, but UTC keeps displayed timestamps unambiguous.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join key (a kiosk token, a busy account) even when the join
    # feeds an aggregation on the same key and the split costs a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Request bodies may repeat a key; like most JSON readers the last one wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage for one job; drop their files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "gatehouse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Make JSON parsing keep the last of repeated keys instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


_LOCAL_ROOTS: dict[int, str] = {}


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir() appends a per-application folder; keep its parent
        # so reruns of a job in a new application find their earlier output.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "gatehouse writes its tables and streaming state there")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="gatehouse-")
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
        _LOCAL_ROOTS[key] = root
    return _LOCAL_ROOTS[key]


def work_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable output folder of ``job`` for the input ``source``.

    The folder sits in the shared checkpoint folder.  A job run twice on the
    same input gets the same folder (so reruns replace their output and
    streaming jobs resume their state); different inputs never share one.
    """
    root = _shared_root(spark)
    if source is None:
        return f"{root}/gatehouse/{job}"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{root}/gatehouse/{job}/{digest}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder, so several results built from it (a new
    state and the request outcomes, say) do not each recompute it, and a lost
    executor does not send the work back to the start."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{_shared_root(df.sparkSession)}/checkpoints")
    return df.checkpoint(eager=True)
