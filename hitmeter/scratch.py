"""Scratch storage in the folder shared by all executors."""

from __future__ import annotations

import logging
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hitmeter.files import Folder, write_and_read
from hitmeter.session import is_local

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hitmeter-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique output path for a job that has none configured."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    logger.info("writing to %s", path)
    return path


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder that exists until the application exits."""
    return Folder(spark, get_shared_folder(spark)).temporary_child()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Truncate the lineage of `rows` by writing them to a scratch folder and reading them back.

    The result survives executor loss and gives Spark accurate size statistics for join planning.
    """
    return write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession)}/rows", *partition_by
    )


def materialize_with_metrics(
    rows: DataFrame, *partition_by: str, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return aggregate metrics observed during the write."""
    observation = Observation()
    metrics = (metric.alias(name) for name, metric in figures.items())
    return (
        materialize(rows.observe(observation, *metrics), *partition_by),
        observation.get,
    )
