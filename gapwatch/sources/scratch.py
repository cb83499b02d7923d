"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. They survive the loss of any executor, cut the
lineage of loops, and give the planner exact sizes. They are removed at the end of their
``scratch_scope``, or else when the program exits.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gapwatch.sources.storage import StoragePath

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="gapwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_scope.get() or _scratch_root(spark)}/gapwatch-{uuid.uuid4().hex}"


def _remove_if_reachable(folder: StoragePath) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.remove()


def scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in the scratch space."""
    path = _new_scratch_path(spark)
    if _scope.get() is None:
        atexit.register(_remove_if_reachable, StoragePath(spark, path))
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove all scratch files created inside the block on exit.

    DataFrames built in the block may read those files, so consume them before it exits.
    """
    scope_dir = StoragePath(spark, _new_scratch_path(spark))
    token = _scope.set(str(scope_dir))
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def _store(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write rows to scratch space and read them back, optionally in another session."""
    spark = spark or rows.sparkSession
    return _store(rows, scratch_path(spark), spark)


def materialise_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialise rows and return them with the named metrics observed during the write."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    materialised = materialise(rows.observe(observation, *metric_columns))
    return materialised, observation.get


class IterationCheckpointer:
    """Materialises the state of each iteration, keeping only the latest checkpoint on disk."""

    def __init__(self) -> None:
        self._newest: StoragePath | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state. The previously returned DataFrame must not be used again."""
        spark = rows.sparkSession
        path = scratch_path(spark)
        materialised = _store(rows, path, spark)
        if self._newest is not None:
            self._newest.remove()
        self._newest = StoragePath(spark, path)
        return materialised
