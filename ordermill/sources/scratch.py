"""Working space that outlives any executor: the folder named by `spark.checkpoint.dir`."""

import re
import tempfile
from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUNNING_JOB: ContextVar[ExitStack | None] = ContextVar("running_job", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor reaches"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder under the shared folder.

    It is deleted when the enclosing `materialize_job` ends, or otherwise on application exit.
    """
    return Folder(spark, shared_folder(spark)).create_temporary(
        label, _RUNNING_JOB.get()
    )


def materialize(df: DataFrame, label: str, *, bulky: bool = False) -> DataFrame:
    """Write `df` to the shared folder and read it back, truncating its lineage.

    Unlike an RDD checkpoint, Parquet gives downstream steps column pruning and accurate size
    statistics. Set `bulky` for large rows, such as full text, to use stronger but slightly slower
    compression.
    """
    return _write_and_read_back(
        df, scratch_folder(df.sparkSession, label), "zstd" if bulky else None
    )


def materialize_job(
    spark: SparkSession, job: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `job`, then delete the intermediate tables it created."""
    folder = scratch_folder(spark, label)
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_RUNNING_JOB.reset, _RUNNING_JOB.set(cleanup_stack))
        return _write_and_read_back(job(), folder)


def _write_and_read_back(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(f"{folder}/rows", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
