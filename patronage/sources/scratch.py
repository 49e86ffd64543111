"""Scratch space on the cluster's shared storage, which survives executor loss."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, is_dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from patronage.sources.files import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_JOB_METADATA_FILE = "_job.json"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Falls back to the system temporary directory in local mode only.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint root, deleted when the application exits."""
    return (
        HadoopPath(spark, get_checkpoint_root(spark))
        .new_temporary(f"patronage-{label}")
        .path
    )


def resolve_state_dir(
    spark: SparkSession, state_dir: str | None, job_name: str, **settings: object
) -> str:
    """Return a resumable job's state directory: ``state_dir``, or a new scratch directory if None.

    The job name and ``settings`` are recorded in ``state_dir`` on first use. Reusing it with a
    different job or settings raises ``ValueError``, to avoid silently mixing incompatible rows.
    """
    if state_dir is None:
        return create_scratch_dir(spark, job_name)
    state_path = HadoopPath(spark, state_dir)
    metadata = json.dumps({job_name: settings}, default=_serialize_setting)
    if not state_path.has(_JOB_METADATA_FILE):
        state_path.publish(_JOB_METADATA_FILE, metadata)
    elif (stored_metadata := state_path.text(_JOB_METADATA_FILE)) != metadata:
        raise ValueError(
            f"{state_dir} was filled by {stored_metadata} and cannot be resumed by {metadata}"
        )
    return state_path.path


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics.
    """
    spark = frame.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    frame.write.parquet(f"{scratch_dir}/rows")
    materialized_df = spark.read.schema(frame.schema).parquet(f"{scratch_dir}/rows")
    _MATERIALIZED_PATHS[materialized_df] = scratch_dir
    return materialized_df


def delete_materialized(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that will not be read again."""
    for frame in materialized_dfs:
        HadoopPath(frame.sparkSession, _MATERIALIZED_PATHS.pop(frame)).drop_temporary()


def materialize_with_metric(
    frame: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, object]:
    """Materialize ``frame`` and return it with the value of ``metric`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, metric.alias("figure")), label
    )
    return materialized_df, observation.get["figure"]


@contextmanager
def reused(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _serialize_setting(setting: object) -> object:
    return asdict(setting) if is_dataclass(setting) else str(setting)
