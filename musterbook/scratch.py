"""Materialize intermediate results to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_FOLDER_LOCK = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir and urlparse(configured_dir).path not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the scratch directory."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


def stage_table(frame: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet in the scratch directory and reading it back.

    Iterative jobs use this instead of :func:`checkpoint`. A checkpoint inherits its plan's size
    estimate, which every self-join squares, whereas a table's size is estimated from its files.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_concurrently(
    materialize: Callable[[DataFrame], DataFrame], *frames: DataFrame
) -> list[DataFrame]:
    """Checkpoint or stage independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        return [
            future.result()
            for future in [pool.submit(wrap_target(step)) for step in steps]
        ]


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="musterbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
