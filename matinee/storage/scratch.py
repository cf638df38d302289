"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from matinee.session import default_setting
from matinee.storage.folder import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Stored as a Spark local property so that concurrent steps inherit the scope.
_SCOPE_KEY = "matinee.scratchScope"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory. Its contents are deleted when the application exits."""
    return f"{_application_dir(spark, _shared_dir(spark))}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so that it does not accumulate in long-running applications."""
    outer_scope = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    with Folder(spark, _application_dir(spark, _shared_dir(spark))).child_for_block(
        "scope"
    ) as path:
        spark.sparkContext.setLocalProperty(_SCOPE_KEY, path)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCOPE_KEY, outer_scope)


def in_scratch_scope(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a :func:`scratch_scope`. The returned DataFrame must read only from stored tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``reader`` session if given.

    This truncates the lineage like a reliable checkpoint. Using Parquet also gives downstream
    steps column pruning and accurate size statistics for join planning.
    """
    spark = reader or df.sparkSession
    path = _step_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up its temporary files.

    Intermediate results are deleted when the call ends, and shuffle files after each write.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = _step_path(spark)
        with scratch_scope(spark), default_setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
            result = step(df, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper


def _step_path(spark: SparkSession) -> str:
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    return (
        f"{scope_dir}/step-{uuid4().hex}" if scope_dir else scratch_path(spark, "step")
    )


@cache
def _application_dir(spark: SparkSession, shared_dir: str) -> str:
    return Folder(spark, shared_dir).child_until_exit("matinee")


def _shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can read and write."
        )
    return tempfile.gettempdir()
