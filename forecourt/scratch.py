"""Scratch storage under `spark.checkpoint.dir` that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Target input size per output file when materializing an intermediate result.
INPUT_BYTES_PER_FILE = 8 << 20


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/forecourt/{label}_{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back to truncate lineage and get accurate size stats."""
    path = new_scratch_path(df.sparkSession, "step")
    _limit_output_files(df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _limit_output_files(df: DataFrame) -> DataFrame:
    """Repartition small inputs to avoid one file per shuffle partition when AQE coalescing is off."""
    conf = df.sparkSession.conf
    if conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true":
        return df
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_files = input_bytes // INPUT_BYTES_PER_FILE + 1
    return (
        df.repartition(num_files)
        if 4 * num_files < int(conf.get("spark.sql.shuffle.partitions"))
        else df
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        return configured_dir
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()
