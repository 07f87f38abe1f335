"""Scratch space on shared cluster storage, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from epilake.session import is_local
from epilake.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def unique_name(purpose: str) -> str:
    """Return ``purpose`` with a random suffix that makes it unique across runs."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path, valid until the enclosing ``scratch_scope`` (or else the application) exits."""
    shared = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return f"{_scope_folder.get() or _application_folder(spark, shared)}/{unique_name(purpose)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so long-running streams do not fill up shared storage."""
    with files.temporary_folder(spark, scratch_path(spark, "scope")) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame,
    purpose: str,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` to scratch space and read it back, using the ``spark`` session if given.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@cache
def _application_folder(spark: SparkSession, shared: str | None) -> str:
    if shared is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared = tempfile.gettempdir()
    folder = f"{shared.rstrip('/')}/{unique_name('epilake')}"
    files.make_application_folder(spark, folder)
    return folder
