"""Session settings the pipeline is tuned for, and the shared scratch folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the pipeline relies on.  Adaptive execution re-plans
# joins at runtime: it turns a sort-merge join into a broadcast only once the
# shuffled side has been measured below the threshold, splits skewed join
# partitions and coalesces small shuffle partitions.  Broadcasts chosen
# before running, from size estimates, are turned off: every broadcast then
# rests on a measured size, and a side that grows past it is shuffled.
PIPELINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Landing folders hold many small files in many folders.  Listing them
    # runs as a Spark job with one task per folder by default (up to
    # 10,000); a few hundred tasks each listing many folders is far cheaper.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the pipeline's settings.

    On a cluster leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` so that one shuffle partition holds ~128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(PIPELINE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_pipeline_conf(spark)
    return spark


def apply_pipeline_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to a session someone else created."""
    for key, value in PIPELINE_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_scratch(spark: SparkSession) -> str:
    """Shared folder for tables a job writes for itself.

    The cluster names its shared, fault-tolerant folder in
    ``spark.checkpoint.dir``; every executor can read it, so tables written
    there survive the loss of any executor.  Only a local session may leave it
    unset; a fresh temporary folder is then chosen and set.
    """
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not named and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {context.master} share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="strata-checkpoint-"))
    # Without a setting, this is the folder that Spark made below the temporary one.
    return named or context.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A folder, unique to this call, below the shared scratch folder."""
    root = shared_scratch(spark).rstrip("/")
    return f"{root}/strata/{label}-{uuid.uuid4().hex[:12]}"
